"""Structured Streaming jobs that incrementally update saved tables as events, edits and decisions arrive."""
