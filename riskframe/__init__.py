"""Credit-risk analytics on Spark: from raw account histories to monitored default scores."""

__version__ = "0.1.0"
