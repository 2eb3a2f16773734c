"""Readers and writers for input tables, text dumps, CSV files and published tables."""
