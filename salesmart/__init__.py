"""Retail sales warehouse on Spark: staging load, star schema, reporting marts and reports."""

__version__ = "0.1.0"
