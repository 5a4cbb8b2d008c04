"""Literacy indicators from school-assessment microdata, on Apache Spark."""

__version__ = "0.1.0"
