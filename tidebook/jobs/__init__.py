"""Batch jobs that modify stored tables. Each publishes atomically and is safe to rerun."""
