"""Jobs with side effects (ingest, upsert, archive sinks) and table-level runs."""
