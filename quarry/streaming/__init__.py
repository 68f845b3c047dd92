"""Structured Streaming jobs: running aggregates over message, comment and log streams,
and an exactly-once incremental loader for arriving log files."""
