"""Continuous versions of the loads on Structured Streaming.

Each job reads a feed as a file stream with its declared schema, keeps its
progress in a checkpoint below the shared scratch folder, and writes
through ``foreachBatch`` with steps that are either idempotent or logged,
so a stop and restart at any point neither loses nor repeats rows."""
