"""Structured Streaming jobs that resume from checkpoints with exactly-once semantics."""
