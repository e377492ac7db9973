"""Readers for tables, landing folders and CSV files."""
