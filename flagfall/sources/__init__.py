"""Readers for raw trip files and the zone lookup, and writers for Parquet tables and CSV files."""
