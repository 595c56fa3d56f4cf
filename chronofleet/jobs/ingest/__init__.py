"""Jobs that ingest raw files and messages into typed tables and reconcile the two feeds."""
