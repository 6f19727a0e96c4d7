"""Sentiment and key-phrase analytics for video comments, on Apache Spark."""

__version__ = "0.1.0"
