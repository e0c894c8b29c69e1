"""Structured Streaming jobs: extract files applied as they arrive."""
