"""The five-stage pipeline from raw files to exported reports, and interactive access to its output tables."""
