"""Structured Streaming jobs: change feeds, topic archives, word counts, log slices."""
