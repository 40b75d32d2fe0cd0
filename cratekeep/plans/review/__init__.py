"""Manual review of findings: worklists, curator decisions and the resulting changes."""
