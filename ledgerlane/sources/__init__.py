"""Readers and writers: feed tables, CSV files, the store, JDBC."""
