"""Ingestion of raw files into bronze tables."""
