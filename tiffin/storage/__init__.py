"""Parquet tables and cursors with atomic commits, on any file system Spark supports."""
