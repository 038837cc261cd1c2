"""Kerbside: ingestion, dashboards and planning for city-mobility feeds on Apache Spark."""

__version__ = "0.1.0"
