"""Feed data sources: CSV deliveries, the archive of landed lines, and raw landed files."""
