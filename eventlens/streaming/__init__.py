"""Structured Streaming jobs: exactly-once appends, running aggregates and stateful assembly."""
