"""Spark jobs that prepare, measure and serve the data behind a content recommender."""

__version__ = "0.1.0"
