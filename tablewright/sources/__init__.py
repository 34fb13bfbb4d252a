"""I/O for Parquet folders, catalog tables, Stata files and the shared workspace."""
