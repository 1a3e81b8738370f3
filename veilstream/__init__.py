"""Validation, enrichment and de-identification of messages and tables on Spark."""

__version__ = "0.1.0"
