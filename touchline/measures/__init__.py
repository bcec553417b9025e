"""Dashboard metrics. Each takes DataFrames as input, so any upstream filters apply."""
