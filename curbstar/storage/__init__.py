"""Storage layer: Parquet and ORC tables with atomic writes, and scratch space."""
