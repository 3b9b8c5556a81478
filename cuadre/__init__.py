"""Bookkeeping analytics on Spark: builds ledgers and dashboard tables from manual worksheets."""

__version__ = "0.1.0"
