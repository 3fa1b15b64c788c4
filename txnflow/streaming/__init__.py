"""Structured Streaming jobs: the same operators, kept current as rows arrive."""
