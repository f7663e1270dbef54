"""Incremental table maintenance for new and reissued monthly files."""
