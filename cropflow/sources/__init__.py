"""Scans and sinks: Parquet and CSV layers, JDBC tables, uploaded CSV lines."""

__all__ = [
]
