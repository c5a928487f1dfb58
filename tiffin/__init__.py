"""Tiffin: an incremental data warehouse for a food-delivery business, built on PySpark."""

__version__ = "0.1.0"
