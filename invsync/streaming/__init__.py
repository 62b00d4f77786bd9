"""Structured Streaming jobs: state kept current as landed batches arrive."""
