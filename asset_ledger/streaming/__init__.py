"""Continuous versions of the ingest, the tier counts and the sync."""
