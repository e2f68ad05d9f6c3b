"""Session lookup jobs and queries over a folder of landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import sessions as s
from starloom.session import configure, fresh_root, join_path, unique_name
from starloom.sinks import Warehouse, write_csv_quoted
from starloom.sources import read_csv_files, read_table

EXTRACT_SCHEMA = ", ".join(f"`{n}` {t}" for n, t in s.EXTRACT_FIELDS)
SESSIONS_SCHEMA = "session_id int, item_in_session int, artist_name string, song_title string, song_length float"
USER_LIBRARY_SCHEMA = ("user_id int, session_id int, item_in_session int, artist_name string, song_title string, "
                       "user_first_name string, user_last_name string")
MUSIC_LIBRARY_SCHEMA = "song_title string, user_id int, user_first_name string, user_last_name string"
NAMESPACE = "sessions_ks"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "event_csv")


def write_extract(spark: SparkSession, extract: DataFrame, path: str) -> DataFrame:
    """Write the extract as one quoted CSV file with a header and read it back."""
    write_csv_quoted(extract, path, single_file=True)
    return read_csv_files(spark, path, EXTRACT_SCHEMA)


def event_csv_extract(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse the daily event lines into the eleven-column extract and land it as CSV."""
    root = out_root or fresh_root(spark, "event_csv_extract")
    return write_extract(spark, s.event_extract(_events(spark, base_dir)), join_path(root, "event_datafile"))


def build_session_tables(spark: SparkSession, event_csv: DataFrame, warehouse: Warehouse,
                         extract_path: str) -> DataFrame:
    """Land the extract, recreate the namespace with empty tables, and load the three tables.

    sessions is clustered by session_id and ordered by item_in_session,
    user_library by (user_id, session_id), music_library by song_title, so each
    lookup reads one bucket.
    """
    extract = s.extract_with_position(event_csv)
    write_extract(spark, extract.drop("file_name", "line_no"), extract_path)
    warehouse.drop_namespace(NAMESPACE)
    warehouse.create_namespace(NAMESPACE)
    layouts = {
        "sessions": (SESSIONS_SCHEMA, ["session_id"], ["item_in_session"]),
        "user_library": (USER_LIBRARY_SCHEMA, ["user_id", "session_id"], ["item_in_session"]),
        "music_library": (MUSIC_LIBRARY_SCHEMA, ["song_title"], ["user_id"]),
    }
    for table, (schema, bucket, sort) in layouts.items():
        warehouse.create_table(NAMESPACE, table, schema, bucket_by=bucket, sort_by=sort)
    builders = {"sessions": s.sessions_table, "user_library": s.user_library_table,
                "music_library": s.music_library_table}
    for table, build in builders.items():
        _, bucket, sort = layouts[table]
        warehouse.replace(NAMESPACE, table, build(extract), bucket_by=bucket, sort_by=sort)
    return warehouse.read(NAMESPACE, "sessions")


def session_query_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the session-table load into a fresh warehouse folder; returns the sessions table."""
    root = root or fresh_root(spark, "session_query_tables")
    wh = Warehouse(spark, join_path(root, "warehouse"), suffix="_" + unique_name("r").split("_", 1)[1])
    return build_session_tables(spark, _events(spark, base_dir), wh, join_path(root, "event_datafile"))


def table_user_library(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.user_library_table(s.extract_with_position(_events(spark, base_dir)))


def table_music_library(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.music_library_table(s.extract_with_position(_events(spark, base_dir)))


def session_item(spark: SparkSession, base_dir: str, session_id: int | None = None,
                 item: int | None = None) -> DataFrame:
    """One session position; by default the lowest (session, item) present."""
    sessions = s.sessions_table(s.extract_with_position(_events(spark, base_dir)))
    if session_id is None or item is None:
        row = (sessions.where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())
               .select(F.min(F.struct("session_id", "item_in_session")).alias("k")).first())
        session_id, item = (row.k.session_id, row.k.item_in_session) if row and row.k else (-1, -1)
    return s.session_item(sessions, session_id, item)


def session_playlist(spark: SparkSession, base_dir: str, user_id: int | None = None,
                     session_id: int | None = None) -> DataFrame:
    """One user's session in order; by default the session with the most items (ties: lowest ids)."""
    lib = s.user_library_table(s.extract_with_position(_events(spark, base_dir)))
    if user_id is None or session_id is None:
        row = (lib.groupBy("user_id", "session_id").count()
               .orderBy(F.desc("count"), "user_id", "session_id").first())
        user_id, session_id = (row.user_id, row.session_id) if row else (-1, -1)
    return s.session_playlist(lib, user_id, session_id)


def song_listeners(spark: SparkSession, base_dir: str, title: str | None = None) -> DataFrame:
    """Listeners of one title; by default the title with the most listeners (ties: lowest)."""
    lib = s.music_library_table(s.extract_with_position(_events(spark, base_dir)))
    if title is None:
        row = lib.groupBy("song_title").count().orderBy(F.desc("count"), "song_title").first()
        title = row.song_title if row else ""
    return s.song_listeners(lib, title)


def sessions_last_write_wins(spark: SparkSession, base_dir: str, run_date: str = "2024-03-15") -> DataFrame:
    return s.sessions_last_write_wins(_events(spark, base_dir), run_date)
