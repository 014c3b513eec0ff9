"""Jobs that ingest calls from captures and extracts into the call table."""
