"""Whole jobs over a dataset folder: named queries, reports, ingest and merges."""
