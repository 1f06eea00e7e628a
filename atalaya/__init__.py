"""Hate-speech and polarisation monitoring for Spanish-language social posts, on Apache Spark."""

__version__ = "0.1.0"
