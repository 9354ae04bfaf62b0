"""Cleaning of source values that the extraction uses as is: measurement units and drug names."""
