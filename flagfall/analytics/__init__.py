"""Exact analyses beyond the standard reports: demand, routes, fares, fleet usage, locations and the zone graph."""
