"""Readers and writers: parquet tables, CSV and line files, JDBC and workbooks."""
