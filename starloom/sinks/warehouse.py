"""Warehouse tables: namespaces and typed tables in Spark's catalogue, stored as Parquet.

Every table has two folders. New contents are written to the one not in use, and
the catalogue's table is then pointed at it. A load that fails midway so leaves the
old rows in place, rows are written once, and a table may be replaced by rows read
from itself. A reader sees the contents it began with until the second replacement
after that. Tables are external: dropping a namespace forgets them without deleting
data, and folders are only ever cleared by Spark's own overwrite.
"""

from __future__ import annotations

from contextlib import contextmanager, nullcontext
from typing import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import join_path, path_exists, spread_partitioned_write


# The two folders of a table.
SLOTS = ("a", "b")
# Without partitions in the catalogue, a partitioned table's contents follow its folder.
TRACK_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


class TableMissingError(RuntimeError):
    """A load targeted a table that has not been created."""


class Warehouse:
    """Namespaces and tables under ``root``; ``suffix`` keeps concurrent runs' names apart."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = root
        self.suffix = suffix

    # names -------------------------------------------------------------
    def db(self, namespace: str) -> str:
        return f"{namespace}{self.suffix}"

    def name(self, namespace: str, table: str) -> str:
        return f"`{self.db(namespace)}`.`{table}`"

    def path(self, namespace: str, table: str, slot: str = SLOTS[0]) -> str:
        return join_path(self.root, namespace, table, slot)

    def _details(self, namespace: str, table: str) -> dict[str, str]:
        """What the catalogue says about a table, by name."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(namespace, table)}").collect()
        return {r.col_name: r.data_type for r in rows}

    def _layout(self, namespace: str, table: str) -> list:
        """Columns with their types and use as partitions or buckets, and how buckets are made."""
        details = self._details(namespace, table)
        columns = self.spark.catalog.listColumns(f"{self.db(namespace)}.{table}")
        return [(c.name, c.dataType, c.isPartition, c.isBucket) for c in columns] + [details.get("Num Buckets"), details.get("Sort Columns")]

    def free_slot(self, namespace: str, table: str) -> str:
        """The folder of a table that doesn't hold its present contents."""
        if not self.exists(namespace, table):
            return SLOTS[0]
        return SLOTS[self._details(namespace, table)["Location"].rstrip("/").endswith("/" + SLOTS[0])]

    # namespaces --------------------------------------------------------
    def create_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(namespace)}` "
                       f"LOCATION '{join_path(self.root, namespace)}'")

    def drop_namespace(self, namespace: str) -> None:
        """Forget a namespace and its tables; their files stay (tables are external)."""
        db = self.db(namespace)
        if not self.spark.catalog.databaseExists(db):
            return
        for t in self.spark.catalog.listTables(db):
            self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{t.name}`")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{db}`")

    # tables ------------------------------------------------------------
    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.db(namespace)}.{table}")

    def require(self, namespace: str, table: str) -> None:
        if not self.exists(namespace, table):
            raise TableMissingError(f"table {self.db(namespace)}.{table} does not exist")

    def create_table(self, namespace: str, table: str, schema: StructType | str,
                     partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (),
                     sort_by: Sequence[str] = (), buckets: int = 0) -> None:
        """Create an empty typed table, replacing any table of that name.

        The table is declared in the catalogue (no Spark job); only when its folder
        already holds files is an empty overwrite written to clear them.
        """
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        self.create_namespace(namespace)
        if path_exists(self.spark, join_path(self.root, namespace, table)):
            self.replace(namespace, table, self.spark.createDataFrame([], schema), partition_by=partition_by,
                         bucket_by=bucket_by, sort_by=sort_by, buckets=buckets)
            return
        name = self.name(namespace, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        ddl = f"CREATE TABLE {name} ({cols}) USING parquet"
        if partition_by:
            ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        if bucket_by:
            ddl += " CLUSTERED BY (" + ", ".join(f"`{c}`" for c in bucket_by) + ")"
            if sort_by:
                ddl += " SORTED BY (" + ", ".join(f"`{c}`" for c in sort_by) + ")"
            ddl += f" INTO {self._buckets(buckets)} BUCKETS"
        with self._setting(TRACK_PARTITIONS, "false"):
            self.spark.sql(ddl + f" LOCATION '{self.path(namespace, table)}'")

    def _buckets(self, buckets: int) -> int:
        return buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    @contextmanager
    def _setting(self, key: str, value: str):
        """Hold a session setting for the duration of a block."""
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, value)
        try:
            yield
        finally:
            self.spark.conf.set(key, previous)

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(f"{self.db(namespace)}.{table}")

    def replace(self, namespace: str, table: str, df: DataFrame, partition_by: Sequence[str] = (),
                bucket_by: Sequence[str] = (), sort_by: Sequence[str] = (), buckets: int = 0) -> None:
        """Replace a table's contents and layout; ``df`` may read the table itself.

        ``bucket_by``/``sort_by`` cluster rows by one key and order them by another,
        so later joins and lookups on the bucket key need no shuffle. Partitioned and
        bucketed writes are rebalanced on their columns first, so each folder or
        bucket gets a few right-sized files instead of one per task.
        """
        self.create_namespace(namespace)
        path = self.path(namespace, table, self.free_slot(namespace, table))
        if bucket_by:
            df = df.hint("rebalance", self._buckets(buckets), *bucket_by)
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        elif sort_by:
            df = df.sortWithinPartitions(*sort_by)
        w = df.write.mode("overwrite").format("parquet").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if bucket_by:
            w = w.bucketBy(self._buckets(buckets), *bucket_by)
            if sort_by:
                w = w.sortBy(*sort_by)
        with self._setting(TRACK_PARTITIONS, "false"), (spread_partitioned_write(self.spark) if partition_by else nullcontext()):
            w.saveAsTable(f"{self.db(namespace)}.{table}__next")
        self._switch(namespace, table, path)

    def _switch(self, namespace: str, table: str, path: str) -> None:
        """Let the table show what was written as its next contents.

        With the same columns and layout this is one change in the catalogue.
        """
        name, following = self.name(namespace, table), self.name(namespace, table + "__next")
        if self.exists(namespace, table):
            if self._layout(namespace, table) == self._layout(namespace, table + "__next"):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"{self.db(namespace)}.{table}")
                self.spark.sql(f"DROP TABLE {following}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"ALTER TABLE {following} RENAME TO {name}")

    def clear_history(self, namespace: str, table: str) -> None:
        """Leave no file of a table's earlier contents in its other folder."""
        path = self.path(namespace, table, self.free_slot(namespace, table))
        if path_exists(self.spark, path):
            self.read(namespace, table).limit(0).write.mode("overwrite").parquet(path)

    def append(self, namespace: str, table: str, df: DataFrame) -> None:
        """Append rows to an existing table."""
        self.require(namespace, table)
        df.select(*self.read(namespace, table).columns).write.mode("append").insertInto(
            f"{self.db(namespace)}.{table}")

    def replace_partitions(self, namespace: str, table: str, df: DataFrame, column: str | None = None,
                           values: Sequence[str] = (), derived: Mapping[str, Column] | None = None) -> None:
        """Replace the rows of every partition that ``df`` has rows for; others stay.

        Of the partitions with ``values`` in ``column``, those without rows in ``df``
        become empty. ``derived`` are columns that follow from the others: they are
        computed where rows are written, not shuffled there. Spark moves new files into place once all are written, so a
        load that fails while writing leaves the old rows.
        """
        self.require(namespace, table)
        files = lambda: {unquote(unquote(f)) for f in self.read(namespace, table).inputFiles()} if values else set()
        partitions = [c.name for c in self.spark.catalog.listColumns(f"{self.db(namespace)}.{table}") if c.isPartition]
        before, columns, derived = files(), self.read(namespace, table).columns, derived or {}
        with self._setting("spark.sql.sources.partitionOverwriteMode", "dynamic"), spread_partitioned_write(self.spark):
            (df.select(*[c for c in columns if c not in derived]).hint("rebalance", *partitions)
             .withColumns(dict(derived)).select(*columns).write.mode("overwrite")
             .insertInto(f"{self.db(namespace)}.{table}"))
        left = before & files()
        others = self.spark.createDataFrame([], df.drop(column).schema) if values else None
        for value in values:
            if any(f"/{column}={value}/" in f for f in left):
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(namespace, table)} PARTITION (`{column}` = '{value}') "
                               "BY NAME SELECT * FROM {nothing}", nothing=others)

    def replace_partition(self, namespace: str, table: str, df: DataFrame, column: str, value: str) -> None:
        """Replace the rows of one partition value by those that ``df`` has for it, if any."""
        rows = df.where(F.col(column) == F.lit(value).cast(df.schema[column].dataType))
        self.replace_partitions(namespace, table, rows, column, [value])
