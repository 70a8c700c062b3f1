"""Spark jobs that turn a marketplace's CSV exports into a star schema and analytics reports."""

__version__ = "0.1.0"
