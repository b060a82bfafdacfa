"""Product analytics on Spark: from raw CSV batches to validated tables, metrics and models."""

__version__ = "0.2.0"
