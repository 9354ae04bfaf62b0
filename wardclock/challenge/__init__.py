"""Import, export and comparison for the external sepsis prediction challenge whose variables the dataset follows."""
