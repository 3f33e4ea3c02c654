"""Relational operators built from Spark built-ins."""
