"""The sync as a restartable Structured Streaming query."""
