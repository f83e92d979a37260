"""Structured Streaming jobs: scoring uploads, log monitoring, early-stopping state."""
