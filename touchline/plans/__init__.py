"""Batch jobs that write tables: load, repair, validate, publish, build and refresh."""
