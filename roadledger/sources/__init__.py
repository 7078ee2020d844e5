"""File I/O: delimited text, Parquet tables, merges and scratch storage."""
