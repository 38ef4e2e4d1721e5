"""Readers and writers for files, catalog tables, databases, keyed tables and the shared scratch folder."""
