"""Readers and writers: landing tables, catalog CSV, document stores, JDBC, text registry."""
