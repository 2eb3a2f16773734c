"""Batch jobs, with one package per type of input."""
