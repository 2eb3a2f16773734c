"""Spark jobs that turn dumps, landed CSV files and stored web pages into clean tables."""

__version__ = "0.1.0"
