"""Sinks for Parquet tables, versioned tables and serving documents."""
