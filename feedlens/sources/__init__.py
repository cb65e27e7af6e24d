"""Feed layouts, line-table readers, ingest and dimension tables."""
