"""Jobs that ingest CSV, code and upsert feeds from external systems."""
