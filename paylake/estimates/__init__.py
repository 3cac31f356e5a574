"""Approximate aggregations that use mergeable sketches to avoid shuffling or sorting every row."""
