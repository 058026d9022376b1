"""Clickstream funnel analytics on Spark: from raw e-commerce events to a warehouse, reports and streaming tables."""

__version__ = "0.1.0"
