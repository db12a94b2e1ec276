"""Structured Streaming jobs: the pipeline stages between layers, and the live views."""
