"""Shared DataFrame transformations: cleaning, feature engineering, joins, quantiles and graphs."""
