"""Descriptive analyses of the cohort, the hourly dataset and the drug orders."""
