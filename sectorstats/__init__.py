"""Weighted statistics on construction and its supporting sectors, computed with Spark."""

__version__ = "0.1.0"
