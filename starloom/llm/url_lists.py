"""Block lists that change over time, applied to page captures as of their fetch time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into ``list_name, host, path, valid_from, valid_to`` intervals.

    ``entries`` has ``list_name, host, path, listed, at``: from ``at`` on, the
    host (with its subdomains) and path prefix is on the list, or off it when
    ``listed`` is false. Each entry holds until the next one for the same list,
    host and path; ``valid_to`` is null while there is none. Of entries at one
    time, a delisting wins. Entries without a host, a time or ``listed`` don't
    count, and a null path covers the whole host.
    """
    path = F.coalesce("path", F.lit("/"))
    known = (entries.where("host IS NOT NULL AND at IS NOT NULL AND listed IS NOT NULL")
             .groupBy("list_name", F.lower("host").alias("host"), path.alias("path"), "at")
             .agg(F.min("listed").alias("listed")))
    changes = Window.partitionBy("list_name", "host", "path").orderBy("at")
    return (known.withColumn("valid_to", F.lead("at").over(changes)).where("listed")
            .select("list_name", "host", "path", F.col("at").alias("valid_from"), "valid_to"))


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``page_id, url, fetched_at, host, lists, allowed`` for each distinct capture.

    ``captures`` has ``page_id, url, fetched_at``. A capture is tested against
    the entries active when it was fetched: its host and every parent domain
    are looked up, and the entry's path must begin the capture's path. ``lists``
    holds the names of the lists that matched, in order. Captures without a
    usable host or without a fetch time match nothing and are allowed.
    """
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    pages = captures.select("page_id", "url", "fetched_at", F.rtrim(F.lower(host), F.lit(".")).alias("host"),
                            F.when(path == "", "/").otherwise(path).alias("page_path"))
    active = validity_intervals(entries)
    looked_up = pages.withColumn("domain", F.explode_outer(domains))
    during = ((F.col("domain") == active["host"]) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
              & F.startswith("page_path", "path"))
    return (looked_up.join(active, during, "left")
            .groupBy("page_id", "url", "fetched_at", looked_up["host"])
            .agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.count(active["host"]).alias("n"))
            .select("page_id", "url", "fetched_at", "host", "lists", (F.col("n") == 0).alias("allowed")))
