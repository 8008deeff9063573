"""Merchant sales analytics on Spark: data cleaning, queries and reports for card payments."""

__version__ = "0.1.0"
