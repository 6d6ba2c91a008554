"""Whole jobs over a folder of stored tables, plus the load and incremental pipelines."""
