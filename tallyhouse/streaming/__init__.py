"""Structured Streaming jobs, and the batch jobs that backfill and audit them."""
