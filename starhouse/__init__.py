"""A dimensional data warehouse for car sales, built and maintained with PySpark."""

__version__ = "0.1.0"
