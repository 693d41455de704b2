"""Sentiment analytics for live-stream chat logs on Apache Spark."""

__version__ = "0.1.0"
