"""Structured Streaming jobs: queue decoding, word counts and running order revenue."""
