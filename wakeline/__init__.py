"""Wakeline uses Spark to keep typed mirror tables in sync with a database's CDC feed."""

__version__ = "0.1.0"
