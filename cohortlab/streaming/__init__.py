"""Streaming jobs that update tables and reports as messages arrive, with exactly-once results across restarts."""
