"""Data sources and sinks: Parquet tables, topics, landing files and warehouses."""
