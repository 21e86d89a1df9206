"""Structured Streaming jobs: relays, event-time windows, keyed state and file watching."""
