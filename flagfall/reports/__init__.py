"""The eight standard reports and their related charts, shares and dashboard tables."""
