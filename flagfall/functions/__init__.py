"""Column functions for wall-clock time and monetary amounts. Like Spark built-ins, they accept a column or its name."""
