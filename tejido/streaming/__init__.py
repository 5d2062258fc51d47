"""Structured Streaming versions of the catalog, fixed-width and sales jobs."""
