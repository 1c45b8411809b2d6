"""Structured Streaming sinks and ingest jobs with checkpoints, audit rows and dead letters."""
