"""Footfall: clickstream and ad-click analytics for a web shop, on Apache Spark."""

__version__ = "0.1.0"
