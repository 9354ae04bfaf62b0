"""Shared operators: temporal joins, interval merging, and exact medians and ranks."""
