"""Applying queued tag and file edits."""
