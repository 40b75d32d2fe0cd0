"""Ingesting file listings and tags from the source files."""
