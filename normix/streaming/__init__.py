"""Structured Streaming jobs over the measurement feed."""
