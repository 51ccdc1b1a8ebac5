"""Structured Streaming jobs that resume from saved progress."""
