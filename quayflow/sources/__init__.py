"""Data sources and sinks: landed CSV files, extracts and stored Parquet tables."""
