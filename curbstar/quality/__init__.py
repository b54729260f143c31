"""Data quality checks before and after a load: input profiling, rejected rows and referential integrity."""
