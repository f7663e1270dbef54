"""Approximate queries that use sampling and sketches to trade accuracy for speed."""
