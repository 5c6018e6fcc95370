"""Jobs that maintain the report history: append, upsert, backfill and compaction."""
