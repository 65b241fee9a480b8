"""Readers and writers: Parquet table folders, CSV feed files and JDBC databases."""
