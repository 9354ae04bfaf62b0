"""Reading and validating the source tables, and ingesting raw dumps."""
