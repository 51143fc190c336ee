"""Readers and writers: Parquet tables, CSV seeds, JDBC, exports and copies."""
