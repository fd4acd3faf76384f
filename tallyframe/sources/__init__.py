"""Data sources and sinks: CSV files, Parquet tables, versioned folders and SQL databases."""
