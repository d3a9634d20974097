"""Data I/O: declared schemas, CSV files, scratch storage and tables that support upserts."""
