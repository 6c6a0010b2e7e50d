"""Warehouse jobs: reset, loads, inserts and their incremental variants."""
