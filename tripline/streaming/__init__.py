"""Incremental jobs over monthly files as they arrive (Structured Streaming)."""
