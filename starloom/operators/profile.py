"""Column profiling: type, duplicate share, null share and sample values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _as_text(df: DataFrame, name: str):
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, (ArrayType, MapType, StructType)):
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(c))
    return c.cast("string")


def profile_columns(df: DataFrame, samples: int = 5) -> DataFrame:
    """One row per column: ``data_type``, ``duplicate_share``, ``null_share``, ``samples``.

    With n rows and d distinct values (null counted as one value),
    duplicate_share = (n - d) / n and null_share = nulls / n. Samples are the
    ``samples`` lowest distinct non-null values as text. Values are unpivoted and
    counted per ``(column, value)``; only per-column summaries are kept, and the
    sample pick is a windowed top-k that Spark limits before its shuffle.
    """
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    texts = df.select(*[_as_text(df, n).alias(n) for n in names])
    long = texts.unpivot([], names, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    # Keeping the count in this branch's filter makes it the same aggregate as the
    # summary's, so Spark computes the unpivoted counts once and reuses the shuffle.
    picked = (per_value.where(F.col("value").isNotNull() & (F.col("n") > 0))
              .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= samples)
              .groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("samples")))
    type_rows = df.sparkSession.createDataFrame([(n, types[n]) for n in names], "column_name string, data_type string")
    return (type_rows.join(summary, "column_name", "left").join(picked, "column_name", "left")
            .select("column_name", "data_type",
                    ((F.col("rows") - F.col("distinct_values")) / F.col("rows")).cast("double").alias("duplicate_share"),
                    (F.col("nulls") / F.col("rows")).cast("double").alias("null_share"),
                    F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples")))
