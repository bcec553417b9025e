"""Build the star schema from raw source tables: repairs, dimensions, facts and benchmarks."""
