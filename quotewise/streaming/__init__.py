"""Structured Streaming jobs and the idempotent table writes they use."""
