"""Structured Streaming jobs and the state tables they keep."""
