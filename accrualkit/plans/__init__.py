"""End-to-end reports, ingest jobs, and their runs over a table folder."""
