"""Table-level jobs: refined tables, fetch planning, ingest, quality reports and analytics."""
