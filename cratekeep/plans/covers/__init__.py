"""Auditing and repairing cover art."""
