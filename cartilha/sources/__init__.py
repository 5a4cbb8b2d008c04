"""Readers for stored tables, raw CSV files, workbooks and data lake file listings."""
