"""Tag cleanup jobs and the full repair pipeline."""
