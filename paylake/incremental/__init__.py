"""Incremental updates to stored tables that produce the same results as a full rebuild."""
