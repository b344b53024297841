"""Customer-retention analytics on Spark: ingest, features, training, scoring and monitoring."""

__version__ = "0.1.0"
