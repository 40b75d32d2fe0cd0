"""Jobs that build the catalog and keep it up to date."""
