"""Structured Streaming jobs: windowed events, keyed state, per-batch writers and query runners."""
