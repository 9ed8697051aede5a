"""Incremental review processing: Structured Streaming ingest and running rating
statistics, and day-by-day upserts into a table keyed by review_id."""
