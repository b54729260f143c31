"""Readers for tickets, price lists and payments in Parquet tables and raw CSV."""
