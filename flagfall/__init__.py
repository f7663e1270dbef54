"""Flagfall: taxi trip analytics on PySpark, from raw monthly files to reports, live tables and models."""

__version__ = "0.1.0"
