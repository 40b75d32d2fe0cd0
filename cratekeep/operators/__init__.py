"""Core business logic, implemented as DataFrame-to-DataFrame transformations."""
