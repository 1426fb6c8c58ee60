"""A Spark lakehouse for daily public-health feeds: ingestion, merges, audits and analytics."""

__version__ = "0.1.0"
