"""Jobs that store parsed album web service responses as lookup tables for the repair jobs."""
