"""Star schema data model: ticket staging, four dimensions, the fact table and their storage."""
