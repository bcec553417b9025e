"""Football tournament analytics on Spark: load, repair, model, audit, measure and publish."""

__version__ = "0.1.0"
