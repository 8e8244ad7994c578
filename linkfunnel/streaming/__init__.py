"""Checkpointed Structured Streaming jobs with exactly-once per-batch outputs, their readers
and compaction."""
