"""Readers and writers: Parquet tables, SQLite files, JDBC databases and bulk files."""
