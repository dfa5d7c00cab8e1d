"""Sinks for Parquet tables, a relational database and the console."""
