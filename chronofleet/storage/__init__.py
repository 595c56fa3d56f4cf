"""Storage for job results: directories, Parquet tables and scratch space."""
