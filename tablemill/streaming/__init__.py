"""Structured Streaming jobs that incrementally update published tables as Parquet files arrive."""
