"""Data sources and sinks: schemas, Parquet and CSV directories, and versioned tables."""
