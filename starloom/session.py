"""Session settings every job relies on.

All timestamps in the warehouses are UTC wall-clock values (TIMESTAMP_NTZ),
so jobs pin the session zone to UTC before they build plans.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Operators wider than this many fields run with per-expression code generation
# instead of whole-stage code generation. The card tables (about 50 columns, 40
# of them cleansed text) otherwise generate one Java method past the JVM's 64 KB
# limit; Spark would fall back after a failed compile, costing seconds per plan.
WHOLE_STAGE_MAX_FIELDS = "40"

# Shuffles start with this many partitions, and adaptive execution merges them up to TASK_BYTES.
# With a small fixed count, each task would hold more as the tables grow, and spill. So would
# tasks that count groups in large pieces of a file, so files are read in pieces of TASK_BYTES.
SHUFFLE_PARTITIONS = 400
TASK_BYTES = "16m"

# Rows with whole texts that Spark hands to Python at once. It copies them outside of its heap,
# so that its usual 10,000 rows take a task hundreds of megabytes.
TEXT_ROWS = 1000


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs assume: UTC session zone, adaptive execution with
    tasks of bounded size, and per-expression code generation for very wide operators."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.maxFields", WHOLE_STAGE_MAX_FIELDS)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTITIONS))
    spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    return spark


def bound_text_batches(spark: SparkSession) -> None:
    """Let Spark hand at most ``TEXT_ROWS`` rows to Python at once; a lower limit of the session stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_ROWS:
        spark.conf.set(key, str(TEXT_ROWS))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for reliable checkpoints.

    When the session has none, a folder under the warehouse directory is set,
    so ``DataFrame.checkpoint`` always writes to storage every executor sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = join_path(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse location (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def join_path(root: str, *parts: str) -> str:
    """Join path segments with '/', keeping any URI scheme of ``root``."""
    out = root.rstrip("/")
    for p in parts:
        out = out + "/" + str(p).strip("/")
    return out


def fresh_root(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the warehouse directory for one run of ``job``."""
    token = uuid.uuid4().hex[:12]
    return join_path(warehouse_dir(spark), "starloom_runs", f"{job}-{token}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python I/O."""
    if path.startswith("file:"):
        p = path[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
        return p
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


class RunInProgressError(RuntimeError):
    """Another run of the same job has not ended yet."""


@contextmanager
def exclusive_run(spark: SparkSession, folder: str, dead_after_hours: float = 6):
    """Hold a job's run folder for one run; refuse while another run holds it.

    Every run creates the next numbered file, which only one of several can do, and
    a second one when it ends, failed or not. A run that never did so counts as
    dead after ``dead_after_hours``.
    """
    path = lambda name: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(folder, name))
    fs = path("0").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path("0").getParent())
    made = {f.getPath().getName(): f.getModificationTime() for f in fs.listStatus(path("0").getParent())}
    last = max((int(name) for name in made if name.isdigit()), default=0)
    if last and f"{last}.ended" not in made and time.time() * 1000 - made[str(last)] < dead_after_hours * 3_600_000:
        raise RunInProgressError(f"run {last} in {folder} has not ended")
    if not fs.createNewFile(path(str(last + 1))):
        raise RunInProgressError(f"another run has just started in {folder}")
    try:
        yield
    finally:
        fs.create(path(f"{last + 1}.ended"), True).close()


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


__all__ = [
    "configure", "bound_text_batches", "checkpoint_dir", "warehouse_dir", "join_path", "fresh_root",
    "local_path", "path_exists", "create_marker", "unique_name", "exclusive_run", "RunInProgressError"
]


@contextmanager
def spread_partitioned_write(spark: SparkSession):
    """Let adaptive execution keep one write task per core for small inputs.

    A partitioned write is rebalanced on its partition columns. When the whole
    input is smaller than the minimum coalesced partition size (1 MB by
    default), adaptive execution merges it into one task, which then opens
    every output folder in turn (hundreds of small files, one after another).
    Inside this block the minimum is lifted, so the input is split over the
    cores (parallelism first) while large inputs keep their advisory size.
    The previous setting is restored afterwards.
    """
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "1b")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
