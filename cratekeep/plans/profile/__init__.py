"""Profiling statistics for a music collection."""
