"""End-to-end jobs that run the named queries on files or topics and write an output table."""
