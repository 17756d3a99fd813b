"""Readers and writers for tables, raw lines and CSV extracts."""
