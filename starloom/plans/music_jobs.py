"""Music warehouse jobs: staging, the four star variants, checks and daily loads.

Every job writes through a ``Warehouse`` (namespaces and tables in Spark's
catalogue) and returns its main table read back. The variants differ in the
ways documented on each job: which plays count, how plays match songs, how
dimension versions are chosen and how the fact is keyed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import anti_match
from starloom.operators.keys import sequence_key
from starloom.operators.loads import load_delete_insert, load_insert_ignore, load_upsert_columns
from starloom.operators.quality import SuiteSpec, constraint_violations, quality_report, require_passed
from starloom.operators.rows import union_all
from starloom.plans import music as m
from starloom.session import exclusive_run, join_path
from starloom.sinks import Warehouse, write_partitioned
from starloom.sources import read_lake_table

NS = "music"

STAGED_EVENTS_SCHEMA = (
    "artist string, auth string, first_name string, gender string, item_in_session bigint, last_name string, "
    "length double, level string, location string, method string, page string, registration bigint, "
    "session_id bigint, song string, status int, ts bigint, user_agent string, user_id bigint, source_file string")
STAGED_SONGS_SCHEMA = (
    "song_id string, num_songs int, title string, artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double, duration double, year int")
USERS_SCHEMA = "user_id bigint, first_name string, last_name string, gender string, level string"
SONGS_SCHEMA = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS_SCHEMA = "artist_id string, name string, location string, latitude double, longitude double"
TIME_SCHEMA = "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
SONGPLAYS_SCHEMA = ("songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
                    "artist_id string, session_id bigint, location string, user_agent string")
HASHED_SONGPLAYS_SCHEMA = SONGPLAYS_SCHEMA.replace("songplay_id bigint", "songplay_id string")

MUSIC_SUITE = SuiteSpec(
    has_rows=["songplays", "users", "songs", "artists", "time"],
    not_null=[("songplays", "songplay_id"), ("users", "user_id"), ("songs", "song_id"), ("songs", "artist_id"),
              ("artists", "artist_id"), ("time", "start_time")],
    unique=[("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time")],
)


# ----------------------------------------------------------------------------- reset and staging
def reset_music(wh: Warehouse, play_log: DataFrame | None = None, catalogue: DataFrame | None = None) -> None:
    """Drop and recreate the music namespace with empty typed staging, dimension and fact tables.

    Staging schemas come from the staging transforms applied to the raw inputs
    when they are given, so the tables always fit what staging produces.
    """
    wh.drop_namespace(NS)
    wh.create_namespace(NS)
    events = m.stage_play_log(play_log).schema if play_log is not None else STAGED_EVENTS_SCHEMA
    songs = m.stage_song_catalogue(catalogue).schema if catalogue is not None else STAGED_SONGS_SCHEMA
    wh.create_table(NS, "staging_events", events)
    wh.create_table(NS, "staging_songs", songs)
    for table, schema in (("users", USERS_SCHEMA), ("songs", SONGS_SCHEMA), ("artists", ARTISTS_SCHEMA),
                          ("time", TIME_SCHEMA), ("songplays", SONGPLAYS_SCHEMA)):
        wh.create_table(NS, table, schema)


def stage_events(wh: Warehouse, play_log: DataFrame) -> DataFrame:
    """Replace ``staging_events`` with the cleansed log; fails when the table does not exist."""
    wh.require(NS, "staging_events")
    wh.replace(NS, "staging_events", m.stage_play_log(play_log))
    return wh.read(NS, "staging_events")


def stage_songs(wh: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Replace ``staging_songs`` with the cleansed catalogue; fails when the table does not exist."""
    wh.require(NS, "staging_songs")
    wh.replace(NS, "staging_songs", m.stage_song_catalogue(catalogue))
    return wh.read(NS, "staging_songs")


# ----------------------------------------------------------------------------- star: first seen
def build_star_first_seen(wh: Warehouse, catalogue: DataFrame, play_log: DataFrame) -> DataFrame:
    """Star keeping first-seen songs, artists and user names, the last user level,
    and a lookup-matched fact numbered 1..n by start time, session and item.

    Dimension loads insert only keys not yet stored (a rerun adds no second copy);
    users take the upsert (names kept, level replaced); the fact is replaced.
    """
    for table, schema in (("users", USERS_SCHEMA), ("songs", SONGS_SCHEMA), ("artists", ARTISTS_SCHEMA),
                          ("time", TIME_SCHEMA), ("songplays", SONGPLAYS_SCHEMA)):
        if not wh.exists(NS, table):
            wh.create_table(NS, table, schema)
    songs_batch = catalogue.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration")
    songs = load_insert_ignore(wh.read(NS, "songs"), songs_batch, "song_id", ["song_id"],
                               ["title", "artist_id", "year", "duration"])
    wh.replace(NS, "songs", songs)
    artists_batch = catalogue.where(F.col("artist_id").isNotNull()).select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"), "song_id")
    artists = load_insert_ignore(wh.read(NS, "artists"), artists_batch, "artist_id", ["song_id"],
                                 ["name", "location", "latitude", "longitude"])
    wh.replace(NS, "artists", artists)
    plays = m.known_users(m.plays(play_log)).select(
        m.user_id().alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "ts", "sessionId", "itemInSession")
    users = load_upsert_columns(wh.read(NS, "users"), plays, "user_id", list(m.PLAY_ORDER),
                                keep=["first_name", "last_name", "gender"], update=["level"])
    wh.replace(NS, "users", users)
    times = m.time_rows(m.plays(play_log).select(m.epoch_millis("ts").alias("start_time")), "monday0")
    stored_time = wh.read(NS, "time")
    new_times = anti_match(times, stored_time.select("start_time"), "start_time")
    wh.replace(NS, "time", union_all(stored_time, new_times))
    # The fact looks songs up in the stored dimensions: title, artist name and
    # duration exact, lowest song id on several matches.
    lookup = wh.read(NS, "songs").join(wh.read(NS, "artists").select("artist_id", F.col("name").alias("artist_name")),
                                       "artist_id")
    matched = m.lookup_first_match(
        m.plays(play_log), lookup.select("title", "artist_name", "duration", "song_id", "artist_id"),
        [("song", "title"), ("artist", "artist_name"), ("length", "duration")],
        pick=["song_id", "artist_id"], order=["song_id"])
    fact = matched.select(m.epoch_millis("ts").alias("start_time"), m.user_id().alias("user_id"), "level",
                          "song_id", "artist_id", F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"), "location",
                          F.col("userAgent").alias("user_agent"))
    # Ties on the stated order (repeated lines) are broken on the other columns,
    # so numbering never depends on partitioning.
    fact = sequence_key(fact, ["start_time", "session_id", "item_in_session", "user_id", "level", "song_id",
                               "artist_id", "location", "user_agent"], "songplay_id")
    wh.replace(NS, "songplays", fact.select(*[c.split()[0] for c in SONGPLAYS_SCHEMA.split(", ")]))
    return wh.read(NS, "songplays")


# ----------------------------------------------------------------------------- star: distinct versions
def build_star_distinct(wh: Warehouse, catalogue: DataFrame, play_log: DataFrame) -> DataFrame:
    """Staged star of distinct dimension versions and a deduplicated, case-insensitively matched fact.

    All staged events count (no page filter). songplays and users are bucketed by
    user_id (songplays sorted by start_time), so joins on the user need no shuffle.
    """
    reset_music(wh, play_log, catalogue)
    events = stage_events(wh, play_log)
    songs = stage_songs(wh, catalogue)
    users = (events.where(F.col("user_id").isNotNull())
             .select("user_id", "first_name", "last_name", "gender", "level").distinct())
    wh.replace(NS, "users", users, bucket_by=["user_id"], sort_by=["user_id"])
    wh.replace(NS, "songs", m.dim_songs(songs))
    wh.replace(NS, "artists", m.dim_artists_distinct(songs))
    wh.replace(NS, "time", m.time_rows(events.select(m.epoch_millis("ts").alias("start_time")), "sunday0"))
    fact = m.fact_matched_distinct(events, songs).withColumn("songplay_id", F.monotonically_increasing_id())
    wh.replace(NS, "songplays", fact.select(*[c.split()[0] for c in SONGPLAYS_SCHEMA.split(", ")]),
               bucket_by=["user_id"], sort_by=["start_time"])
    return wh.read(NS, "songplays")


def star_constraint_violations(wh: Warehouse) -> DataFrame:
    """Declared-constraint breaches of the stored star (not-null and unique keys, foreign keys)."""
    tables = {t: wh.read(NS, t) for t in ("songplays", "users", "songs", "artists", "time")}
    return constraint_violations(
        tables,
        {"songplays": "songplay_id", "users": "user_id", "songs": "song_id", "artists": "artist_id",
         "time": "start_time"},
        [("songplays", "user_id", "users", "user_id"), ("songplays", "song_id", "songs", "song_id"),
         ("songplays", "artist_id", "artists", "artist_id"), ("songplays", "start_time", "time", "start_time")])


# ----------------------------------------------------------------------------- star: partitioned lake
def build_lake(spark: SparkSession, catalogue: DataFrame, play_log: DataFrame, out: str) -> DataFrame:
    """Parquet lake tables from the raw inputs; every table is replaced on rerun.

    songs are partitioned by year and artist_id; time and songplays by year and
    month. The fact pairs each play with every case-insensitive catalogue match and
    numbers rows 1..n by start time, session, item and song.
    """
    songs = (catalogue.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
             .select("song_id", "title", "artist_id", "year", "duration").distinct())
    write_partitioned(songs, join_path(out, "songs"), ["year", "artist_id"])
    m.dim_artists_distinct(catalogue).write.mode("overwrite").parquet(join_path(out, "artists"))
    m.dim_users_distinct(play_log).write.mode("overwrite").parquet(join_path(out, "users"))
    plays = m.plays(play_log)
    time = m.time_rows(plays.select(m.epoch_seconds("ts").alias("start_time")), "workday")
    write_partitioned(time, join_path(out, "time"), ["year", "month"])
    fact = sequence_key(m.lake_matched_plays(catalogue, play_log),
                        ["start_time", "session_id", "item_in_session", "song_id", "user_id", "level",
                         "artist_id", "location", "user_agent"], "songplay_id")
    fact = fact.select("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                       "location", "user_agent", F.year("start_time").cast("int").alias("year"),
                       F.month("start_time").cast("int").alias("month"))
    write_partitioned(fact, join_path(out, "songplays"), ["year", "month"])
    return read_lake_table(spark, join_path(out, "songplays")).select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
        "user_agent", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


# ----------------------------------------------------------------------------- star: scheduled staged load
def load_star_hourly(wh: Warehouse, catalogue: DataFrame, play_log: DataFrame, run_hour: str) -> DataFrame:
    """Stage, load and check the star for ``run_hour``; returns the stored report of its checks.

    Staged tables are replaced and latest-version dimensions loaded delete-then-insert.
    The fact is left-joined and keyed by the session-and-second hash. Songs without an
    artist id are set aside in ``songs_set_aside``; plays of them still get their song id.
    """
    events, songs = stage_events(wh, play_log), stage_songs(wh, catalogue)
    columns = lambda schema: [c.split()[0] for c in schema.split(", ")]
    wh.replace(NS, "songplays_hashed", m.fact_hashed(events, songs).select(*columns(HASHED_SONGPLAYS_SCHEMA)))
    versions = songs.select(*columns(SONGS_SCHEMA)).distinct()
    wh.replace(NS, "songs_set_aside", versions.where("artist_id is null"))
    batches = {
        "users": (m.staged_users_latest(events), "user_id"),
        "artists": (m.dim_artists_latest(songs), "artist_id"),
        "songs": (versions.where("artist_id is not null"), "song_id"),
        "time": (m.time_rows(wh.read(NS, "songplays_hashed").select("start_time"), "sunday0"), "start_time"),
    }
    for table, (batch, key) in batches.items():
        wh.replace(NS, table, load_delete_insert(wh.read(NS, table), batch, key))
    tables = {"songplays": wh.read(NS, "songplays_hashed"), **{t: wh.read(NS, t) for t in batches}}
    report = quality_report(tables, MUSIC_SUITE).select(F.lit(run_hour).alias("run_hour"), "*")
    if wh.exists(NS, "load_checks"):
        report = load_delete_insert(wh.read(NS, "load_checks"), report, "run_hour")
    wh.replace(NS, "load_checks", report)
    return wh.read(NS, "load_checks").where(F.col("run_hour") == run_hour).drop("run_hour")


def build_star_hourly(wh: Warehouse, catalogue: DataFrame, play_log: DataFrame, run_hour: str, runs: str) -> DataFrame:
    """The scheduled load of ``run_hour``; a failed check fails it, once the report is stored.

    ``runs`` is the job's folder of runs: while one is under way, others are refused.
    """
    with exclusive_run(wh.spark, runs):
        require_passed(load_star_hourly(wh, catalogue, play_log, run_hour))
    return wh.read(NS, "songplays_hashed")


# ----------------------------------------------------------------------------- erasure
def without_users(df: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Rows of all others than ``user_ids``, logged-out ones included. The ids go to every task, so no row is shuffled."""
    erased = df.sparkSession.createDataFrame([(u,) for u in set(user_ids)], "user_id bigint")
    return df.join(F.broadcast(erased), "user_id", "left_anti").select(*df.columns)


def forget_users(wh: Warehouse, user_ids: Sequence[int]) -> DataFrame:
    """Erase users from the hourly star; returns the rows removed from and kept in each table.

    The staged log goes last, so a stopped erasure can simply be repeated. Each table
    keeps its old rows until the new ones are written; then its folder of earlier contents
    is cleared too, also where an earlier erasure stopped short of that. Times at which
    only erased plays started go with them. Logged-out rows stay.
    """
    without = lambda df: without_users(df, user_ids)
    stored = lambda table: wh.read(NS, table)
    kept = {
        "songplays": ("songplays_hashed", without),
        "users": ("users", without),
        "time": ("time", lambda df: df.join(stored("songplays_hashed").select("start_time").distinct(), "start_time", "left_semi").select(*df.columns)),
        "staging_events": ("staging_events", without),
    }
    report = []
    for name, (table, rest) in kept.items():
        before = stored(table).count()
        if rest(stored(table)).count() < before:
            wh.replace(NS, table, rest(stored(table)))
        wh.clear_history(NS, table)
        after = stored(table).count()
        report.append((name, before - after, after))
    return wh.spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")


# ----------------------------------------------------------------------------- daily loads
def file_date(col: str = "source_file"):
    """The YYYY-MM-DD date in a daily log file name, as DATE."""
    return F.to_date(F.regexp_extract(F.col(col), r"(\d{4}-\d{2}-\d{2})", 1))


def split_by_day(play_log: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """(rows of files before ``day``, rows of ``day``'s file)."""
    d = F.to_date(F.lit(day))
    return play_log.where(file_date() < d), play_log.where(file_date() == d)


def append_plays_day(wh: Warehouse, catalogue: DataFrame, play_log: DataFrame, day: str) -> DataFrame:
    """Store the lookup fact of earlier files, then append ``day``'s file without deduplication."""
    earlier, batch = split_by_day(play_log, day)
    wh.replace(NS, "plays", m.fact_plays_lookup(catalogue, earlier))
    wh.append(NS, "plays", m.fact_plays_lookup(catalogue, batch))
    return wh.read(NS, "plays")


def users_delete_insert(wh: Warehouse, play_log: DataFrame, day: str) -> DataFrame:
    """Store earlier user versions, then delete keys in ``day``'s batch and insert the batch."""
    earlier, batch = split_by_day(play_log, day)
    wh.replace(NS, "users_versions", m.dim_users_distinct(earlier))
    merged = load_delete_insert(wh.read(NS, "users_versions"), m.dim_users_distinct(batch), "user_id")
    wh.replace(NS, "users_versions", merged)
    return wh.read(NS, "users_versions")


def _first_plays(rows: DataFrame) -> DataFrame:
    return m.known_users(m.plays(rows)).select(
        m.user_id().alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "ts", "sessionId", "itemInSession")


def users_insert_ignore(wh: Warehouse, play_log: DataFrame, day: str) -> DataFrame:
    """Store each user's first earlier play, then insert only users new in ``day``'s batch."""
    earlier, batch = split_by_day(play_log, day)
    values = ["first_name", "last_name", "gender", "level"]
    first = m.first_per_key(_first_plays(earlier), ["user_id"], list(m.PLAY_ORDER), values)
    wh.replace(NS, "users_first", first.select("user_id", *values))
    merged = load_insert_ignore(wh.read(NS, "users_first"), _first_plays(batch), "user_id",
                                list(m.PLAY_ORDER), values)
    wh.replace(NS, "users_first", merged)
    return wh.read(NS, "users_first")


def users_upsert_level(wh: Warehouse, play_log: DataFrame, day: str) -> DataFrame:
    """Store earlier users (first names, last level), then upsert ``day``'s plays:
    names keep their stored value, level takes the batch's last value even when null."""
    earlier, batch = split_by_day(play_log, day)
    wh.replace(NS, "users_upsert", m.dim_users_upsert(earlier))
    merged = load_upsert_columns(wh.read(NS, "users_upsert"), _first_plays(batch), "user_id",
                                 list(m.PLAY_ORDER), keep=["first_name", "last_name", "gender"], update=["level"])
    wh.replace(NS, "users_upsert", merged)
    return wh.read(NS, "users_upsert")

