"""Declared schemas and data tests of the source tables, and readers for Parquet and JDBC sources."""
