"""Structured Streaming jobs: capture landing, contract split, incremental state, label joins."""
