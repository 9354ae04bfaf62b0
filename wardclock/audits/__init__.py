"""Data quality audits of the source tables, the feature rules and the records that the extraction silently drops."""
