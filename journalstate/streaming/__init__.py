"""Structured Streaming versions of the cell merge jobs."""
