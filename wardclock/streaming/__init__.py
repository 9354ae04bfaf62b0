"""Streaming queries that incrementally update the dataset, hourly tables, boards and alerts.

Results may be reported weeks after they were measured, so queries that must match a batch job use no watermark and
accept arbitrarily late data. They keep their state in date-partitioned tables, and each micro-batch reads only the
affected dates. Only the open-stay warnings query bounds lateness and keeps its windows in Spark's state store.

Each query checkpoints to its output directory and resumes from there on restart. It runs at the given trigger
interval, such as '1 minute', or by default processes all available input and stops.
"""
