"""Dimensional models, query-first tables, analytical queries and end-to-end jobs."""
