"""Spark jobs that turn a social status feed into topics, tables, windowed counts and reports."""

__version__ = "0.1.0"
