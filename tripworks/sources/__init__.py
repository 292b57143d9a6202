"""Readers: Parquet tables and files, CSV, paged JSON, JDBC and catalog views."""
