"""Structured Streaming jobs whose results do not depend on arrival order or batch boundaries.

Corrections can arrive months late and must still be applied, so no job sets a watermark. State
therefore grows with the number of keys, and is stored in RocksDB or in persisted tables.
"""
