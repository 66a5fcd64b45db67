"""Data I/O: table schemas, CSV files, working directories and keyed tables with upsert support."""
