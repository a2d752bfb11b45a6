"""Whole jobs (ingest, release, publish) and one runnable query per result."""
