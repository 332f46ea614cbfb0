"""Data sources and sinks: Parquet tables, landing files, messages and databases."""
