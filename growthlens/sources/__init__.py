"""Data I/O: table schemas, Parquet tables, CSV files and atomic publishing."""
