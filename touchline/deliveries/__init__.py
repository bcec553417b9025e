"""Ingestion of editions redelivered by the provider, each as three CSV files stored as raw lines."""
