"""Readers and writers for raw tables, bronze data, Parquet, CSV, keyed tables and catalogs."""
