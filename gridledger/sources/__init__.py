"""Readers for the raw extracts, staged batches, databases and archives."""
