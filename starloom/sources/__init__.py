"""Data sources and sinks: Parquet feeds, CSV files, ZIP archives and stored tables."""
