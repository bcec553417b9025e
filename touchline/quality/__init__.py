"""Audits, reconciliation and profiling that report data-quality issues without modifying data."""
