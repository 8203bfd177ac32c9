"""Streaming jobs that incrementally update tables as dumps arrive."""
