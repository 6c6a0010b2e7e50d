"""Approximate queries using sketches and samples, and user similarity search."""
