"""I/O for CSV exports, Parquet tables, JSON documents and shared scratch storage."""
