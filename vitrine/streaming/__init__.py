"""Structured Streaming jobs: continuous landing, upserts, windows, sessions and state."""
