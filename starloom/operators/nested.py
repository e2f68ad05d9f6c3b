"""Nested data: generic JSON flattening, key census, and paired list explosion.

Documents are parsed once into Spark's VARIANT type and descended one object
level per step with ``variant_explode``. Each step is an ordinary distributed
generator; the loop on the Spark driver runs once per nesting level, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import split_field


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _json_text(v: Column) -> Column:
    """Compact JSON text of a variant value.

    A number written with a decimal point but no fraction (``1.0``) is held as a
    scale-0 decimal; its text keeps the ``.0`` so it reads back as a float.
    """
    whole_decimal = F.schema_of_variant(v).rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(whole_decimal, F.concat(F.to_json(v), F.lit(".0"))).otherwise(F.to_json(v))


def _nodes(df: DataFrame, id_col: str, json_col: str, max_depth: int | None) -> DataFrame:
    """Values where the descent into each JSON object ends: ``_id, _path, _v``.

    These are all leaves, empty objects and, at ``max_depth``, objects left whole. Each
    level's step puts the entries of an object in its place and keeps other values, so
    the steps form one pipeline over the documents, and no level is stored.
    """
    spark = df.sparkSession
    nodes = df.select(F.col(id_col).alias("_id"), F.array().cast("array<string>").alias("_path"),
                      F.try_parse_json(F.col(json_col)).alias("_v"))
    level = 0
    while max_depth is None or level < max_depth:
        # Only entries of the level above can hold further levels.
        open_ = F.when(F.size("_path") == level, F.col("_v")).outer()
        entries = nodes.lateralJoin(spark.tvf.variant_explode_outer(open_))
        if entries.where(F.col("key").isNotNull()).isEmpty():
            break
        level += 1
        # Items of a list have no key; the list stays whole, once.
        is_entry = F.col("key").isNotNull()
        nodes = (entries.where(is_entry | (F.coalesce("pos", F.lit(0)) == 0))
                 .select("_id", F.when(is_entry, F.concat("_path", F.array("key"))).otherwise(F.col("_path")).alias("_path"),
                         F.when(is_entry, F.col("value")).otherwise(F.col("_v")).alias("_v")))
    return nodes.where(F.size("_path") > 0)


def flatten_leaves(df: DataFrame, id_col: str, json_col: str, max_depth: int | None = None) -> DataFrame:
    """One row per non-object value of each JSON document, with its key path.

    Output: ``id_col``, ``path`` (object keys from the root), ``depth`` and ``value``
    (the leaf as compact JSON text; JSON null gives ``null``). Arrays are leaves;
    empty objects give no row.
    """
    return (_nodes(df, id_col, json_col, max_depth).where(~_is_object(F.col("_v")))
            .select(F.col("_id").alias(id_col), F.col("_path").alias("path"), F.size("_path").alias("depth"),
                    _json_text(F.col("_v")).alias("value")))


def key_census(df: DataFrame, id_col: str, json_col: str, max_depth: int | None = None) -> DataFrame:
    """Distinct ``(level, key)`` pairs of object keys; level 1 is the root's keys."""
    keys = _nodes(df, id_col, json_col, max_depth).select(F.posexplode("_path").alias("level", "key"))
    return keys.select((F.col("level") + 1).alias("level"), "key").distinct()


def zip_explode(df: DataFrame, ids_col: str, names_col: str, cap: int | None = None,
                delimiter: str = "&", id_name: str = "id", name_name: str = "name") -> DataFrame:
    """Pair the n-th id of a list with the n-th ``delimiter``-separated name.

    The ids set the row count (at most ``cap``); a missing name piece is ``''``;
    a null name text gives null names.
    """
    ids = F.col(ids_col) if cap is None else F.slice(F.col(ids_col), 1, cap)
    exploded = df.select("*", F.posexplode(ids).alias("_pos", "_id"))
    return exploded.select(
        "*",
        F.col("_id").alias(id_name),
        split_field(names_col, delimiter, F.col("_pos") + F.lit(1)).alias(name_name),
    ).drop("_pos", "_id")
