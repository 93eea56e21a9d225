"""Spark pipelines for purchase data: CSV ingestion, serving tables, lookups and sales reports."""

__version__ = "0.1.0"
