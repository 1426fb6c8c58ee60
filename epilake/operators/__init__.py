"""Lazy DataFrame transformations for cleaning, versioning, merging and joining."""
