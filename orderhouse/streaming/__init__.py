"""Structured Streaming pipelines and their idempotent sinks."""
