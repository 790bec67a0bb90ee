"""Structured Streaming jobs: the journaled consumer and continuously maintained tables."""
