"""Structured Streaming jobs: consumers with checkpointed progress and idempotent sinks."""
