"""starloom: dimensional warehouses on Spark.

Raw JSON, CSV and nested feeds are read, cleansed, flattened and modelled as
star, snowflake and query-first tables, loaded in full or incrementally,
checked, profiled and queried, all through Spark's DataFrame, SQL and
Structured Streaming APIs.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
