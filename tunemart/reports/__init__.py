"""Exact reports over the star schema and the event log."""
