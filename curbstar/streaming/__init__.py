"""Structured Streaming jobs that resume from their checkpoint with exactly-once semantics.

Tickets arrive months late and some are dated far in the future, so no job sets a watermark: one mistyped
date would cause every subsequent valid ticket to be dropped as late. State is kept small and stored in RocksDB.
"""
