"""Data quality: profiling, deduplication, rejected records, and coverage and revenue audits."""
