"""Warehouse jobs and analytical queries, each a function of (spark, source folder)."""
