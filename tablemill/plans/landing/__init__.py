"""Profiling, typed loading and quarantine for landing-zone CSV files with an unknown schema."""
