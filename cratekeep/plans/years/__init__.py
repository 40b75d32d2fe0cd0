"""Auditing and repairing release years."""
