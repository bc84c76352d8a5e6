"""Structured Streaming jobs: running word counts, hourly item counts, live assignment."""
