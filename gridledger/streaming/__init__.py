"""Structured Streaming jobs that keep the archives and live counts current."""
