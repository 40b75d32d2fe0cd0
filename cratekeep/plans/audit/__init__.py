"""Library-wide audits and health reports."""
