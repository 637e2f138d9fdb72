"""I/O for Parquet tables, source text files, databases and shared scratch space."""
