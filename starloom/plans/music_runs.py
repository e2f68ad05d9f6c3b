"""Music jobs run end to end over a folder of landed raw tables.

Each run writes into a fresh folder under the session's warehouse directory
(``spark.sql.warehouse.dir``) with its own catalogue namespace names, and
returns the job's main table read back from storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


from starloom.plans import music_jobs as jobs
from starloom.session import configure, fresh_root, join_path
from starloom.sinks import Warehouse
from starloom.sources import read_dated_slice, read_table

DEFAULT_DAY = "2024-03-15"
LOG_FILE_TEMPLATE = "log_data/{YYYY}/{MM}/{YYYY}-{MM}-{DD}-events.json"


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A warehouse in a fresh folder with run-unique namespace names."""
    configure(spark)
    root = fresh_root(spark, job)
    return Warehouse(spark, join_path(root, "warehouse"), suffix="_" + uuid.uuid4().hex[:8])


def _raw(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "song_catalogue"), read_table(spark, base_dir, "play_log")


def stage_play_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the music namespace and replace its staging events table from the log."""
    wh = new_warehouse(spark, "stage_play_log")
    cat, log = _raw(spark, base_dir)
    jobs.reset_music(wh, log, cat)
    return jobs.stage_events(wh, log)


def stage_song_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the music namespace and replace its staging songs table from the catalogue."""
    wh = new_warehouse(spark, "stage_song_catalogue")
    cat, log = _raw(spark, base_dir)
    jobs.reset_music(wh, log, cat)
    return jobs.stage_songs(wh, cat)


def music_star_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "music_star_first_seen")
    cat, log = _raw(spark, base_dir)
    return jobs.build_star_first_seen(wh, cat, log)


def music_star_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "music_star_distinct")
    cat, log = _raw(spark, base_dir)
    return jobs.build_star_distinct(wh, cat, log)


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the distinct-version star, then report its constraint breaches."""
    wh = new_warehouse(spark, "constraint_violations")
    cat, log = _raw(spark, base_dir)
    jobs.build_star_distinct(wh, cat, log)
    return jobs.star_constraint_violations(wh)


def music_lake_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    cat, log = _raw(spark, base_dir)
    return jobs.build_lake(spark, cat, log, join_path(fresh_root(spark, "music_lake_partitioned"), "lake"))


def music_star_hourly(spark: SparkSession, base_dir: str, run_hour: str = "2024-04-01T00") -> DataFrame:
    """One scheduled run: reset (first run), stage, load, check."""
    wh = new_warehouse(spark, "music_star_hourly")
    cat, log = _raw(spark, base_dir)
    jobs.reset_music(wh, log, cat)
    return jobs.build_star_hourly(wh, cat, log, run_hour, join_path(wh.root, "runs"))


def music_quality_suite(spark: SparkSession, base_dir: str, run_hour: str = "2024-04-01T00") -> DataFrame:
    """The report that the scheduled load stores, failed checks included."""
    wh = new_warehouse(spark, "music_quality_suite")
    cat, log = _raw(spark, base_dir)
    jobs.reset_music(wh, log, cat)
    return jobs.load_star_hourly(wh, cat, log, run_hour)


def forget_users(spark: SparkSession, base_dir: str, user_ids: Sequence[int] = (42,)) -> DataFrame:
    """Load the star of the whole log, then erase ``user_ids`` from it."""
    wh = new_warehouse(spark, "forget_users")
    cat, log = _raw(spark, base_dir)
    jobs.reset_music(wh, log, cat)
    jobs.load_star_hourly(wh, cat, log, "2024-04-01T00")
    return jobs.forget_users(wh, user_ids)


def play_log_day_slice(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The rows of one run date's daily log file."""
    configure(spark)
    return read_dated_slice(read_table(spark, base_dir, "play_log"), "source_file", day, LOG_FILE_TEMPLATE)


def plays_append_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    wh = new_warehouse(spark, "plays_append_day")
    cat, log = _raw(spark, base_dir)
    return jobs.append_plays_day(wh, cat, log, day)


def users_delete_insert(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    wh = new_warehouse(spark, "users_delete_insert")
    _, log = _raw(spark, base_dir)
    return jobs.users_delete_insert(wh, log, day)


def users_insert_ignore(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    wh = new_warehouse(spark, "users_insert_ignore")
    _, log = _raw(spark, base_dir)
    return jobs.users_insert_ignore(wh, log, day)


def users_upsert_level(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    wh = new_warehouse(spark, "users_upsert_level")
    _, log = _raw(spark, base_dir)
    return jobs.users_upsert_level(wh, log, day)
