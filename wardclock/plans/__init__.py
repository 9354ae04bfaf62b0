"""The extraction pipeline: its stages, checks and reports, and the runs and loads that persist their output."""
