"""Streaming jobs that incrementally update tables as files, records or questions arrive."""
