"""Storage layer: partitioned catalog tables, merges, logs and exports."""
