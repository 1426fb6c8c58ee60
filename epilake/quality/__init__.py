"""Data quality checks for landed files, keys, values, timeliness and silver join coverage."""
