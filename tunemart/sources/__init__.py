"""Data sources: raw JSON files, path lists and staging tables."""
