"""Retail sales analytics on Spark: load, clean, join, profile and publish reports."""

__version__ = "0.1.0"
