"""Reading and writing: Parquet tables, CSV files, catalog tables and file checks."""
