"""Music queries over a folder of landed raw tables.

Each function takes ``(spark, base_dir)`` plus optional parameters and returns
a lazy DataFrame. Parameters left out are derived from the data with Spark
(for example the artist with the most catalogued songs), so a report always
has a meaningful subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import churn, songs
from starloom.plans import music as m
from starloom.session import configure
from starloom.sources import read_table


def _inputs(spark: SparkSession, base_dir: str):
    configure(spark)
    return read_table(spark, base_dir, "song_catalogue"), read_table(spark, base_dir, "play_log")


def busiest_artist(catalogue: DataFrame) -> str | None:
    """The artist id with the most catalogue rows (ties: lowest id)."""
    row = (catalogue.where(F.col("artist_id").isNotNull()).groupBy("artist_id").count()
           .orderBy(F.desc("count"), F.asc("artist_id")).select("artist_id").first())
    return row[0] if row else None


def busiest_artist_name(catalogue: DataFrame) -> str | None:
    """The lower-cased artist name with the most catalogue rows (ties: lowest name)."""
    row = (catalogue.where(F.col("artist_id").isNotNull())
           .groupBy(F.lower("artist_name").alias("n")).count()
           .orderBy(F.desc("count"), F.asc("n")).select("n").first())
    return row[0] if row else None


def dim_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, _ = _inputs(spark, base_dir)
    return m.dim_songs(cat)


def dim_artists_first(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, _ = _inputs(spark, base_dir)
    return m.dim_artists_first(cat)


def dim_artists_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, _ = _inputs(spark, base_dir)
    return m.dim_artists_distinct(cat)


def dim_artists_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, _ = _inputs(spark, base_dir)
    return m.dim_artists_latest(cat)


def dim_users_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    _, log = _inputs(spark, base_dir)
    return m.dim_users_upsert(log)


def dim_users_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    _, log = _inputs(spark, base_dir)
    return m.dim_users_distinct(log)


def dim_users_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    _, log = _inputs(spark, base_dir)
    return m.dim_users_latest(log)


def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    _, log = _inputs(spark, base_dir)
    return m.dim_time(log)


def fact_plays_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, log = _inputs(spark, base_dir)
    return m.fact_plays_lookup(cat, log)


def songplay_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    _, log = _inputs(spark, base_dir)
    return m.songplay_key_collisions(log)


def songplay_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    _, log = _inputs(spark, base_dir)
    return m.songplay_rollup(log)


def songs_by_artist(spark: SparkSession, base_dir: str, name_lower: str | None = None) -> DataFrame:
    cat, _ = _inputs(spark, base_dir)
    if name_lower is None:
        name_lower = busiest_artist_name(cat) or ""
    return m.songs_by_artist(cat, name_lower)


def yearly_listeners(spark: SparkSession, base_dir: str, artist_id: str | None = None) -> DataFrame:
    cat, log = _inputs(spark, base_dir)
    if artist_id is None:
        artist_id = busiest_artist(cat) or ""
    return m.yearly_listeners(cat, log, artist_id)


def listeners_by_artist_year(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, log = _inputs(spark, base_dir)
    return m.listeners_by_artist_year(cat, log)


def listeners_by_artist_year_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, log = _inputs(spark, base_dir)
    return m.listeners_by_artist_year_approx(cat, log)


def stage_play_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged events rows (without writing them)."""
    _, log = _inputs(spark, base_dir)
    return m.stage_play_log(log)


def stage_song_catalogue_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged songs rows (without writing them)."""
    cat, _ = _inputs(spark, base_dir)
    return m.stage_song_catalogue(cat)


def session_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays and minutes per session, summarised per subscription level."""
    _, log = _inputs(spark, base_dir)
    return m.session_lengths(log)


def user_level_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each user's free/paid level over the whole log."""
    _, log = _inputs(spark, base_dir)
    return m.user_level_history(log)


def user_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user activity, page counts and churn over the whole log."""
    _, log = _inputs(spark, base_dir)
    return m.user_engagement(log)


def top_songs_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The most played catalogue songs of every day in the log."""
    cat, log = _inputs(spark, base_dir)
    return m.top_songs_per_day(cat, log, k)


def songs_played_together(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The songs most often heard in the same sessions as each played song."""
    cat, log = _inputs(spark, base_dir)
    return songs.songs_played_together(cat, log, k)


def catalogue_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Played songs that the catalogue lacks or records differently, with the nearest one."""
    cat, log = _inputs(spark, base_dir)
    return songs.catalogue_gaps(cat, log)


def churn_risk(spark: SparkSession, base_dir: str, cutoff: str = "2024-03-25") -> DataFrame:
    """Each current user's risk of cancelling in the week from ``cutoff``; logs how well it separates."""
    _, log = _inputs(spark, base_dir)
    return churn.report_separation(churn.churn_risk(log, cutoff))


def churn_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate and plays before churn per registration week and level."""
    _, log = _inputs(spark, base_dir)
    return churn.churn_by_cohort(log)
