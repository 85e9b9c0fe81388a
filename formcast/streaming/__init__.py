"""Structured Streaming jobs that incrementally update result tables.

Box-score lines can arrive arbitrarily late and must still be counted, so no job uses a watermark.
State is stored off-heap in RocksDB and holds only per-key aggregates, never raw rows.
"""
