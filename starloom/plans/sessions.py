"""Query-first lookup tables from daily CSV event files.

``event_csv`` holds the raw lines of the files (``file_name``, ``line_no``,
``line``). Lines are parsed by position with Spark's CSV parser, rows without
an artist are dropped, and three tables are keyed for the questions they
answer: a session's item, a user's session playlist, and a song's listeners.
When a key repeats, the row from the latest file position wins, the way a
later write replaces an earlier one in a key-value store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.loads import load_last_write_wins
from starloom.operators.pick import last_per_key

# Header of the daily event files: field names in file order.
CSV_FIELDS = ("artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
              "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId")

# Fields kept in the extract with their types, in output order (zero-based
# positions 0, 2, 3, 4, 5, 6, 7, 8, 12, 13 and 16 of the file).
EXTRACT_FIELDS = (("artist", "string"), ("firstName", "string"), ("gender", "string"), ("itemInSession", "int"),
                  ("lastName", "string"), ("length", "double"), ("level", "string"), ("location", "string"),
                  ("sessionId", "int"), ("song", "string"), ("userId", "int"))

_CSV_SCHEMA = ", ".join(f"`{f}` string" for f in CSV_FIELDS)
_WIN_ORDER = ["file_name", "line_no"]


def parse_event_lines(event_csv: DataFrame) -> DataFrame:
    """Every data line parsed into the 17 string fields, with its file position."""
    data = event_csv.where((F.col("line_no") != 0) & (F.col("line") != F.lit("")))
    parsed = data.select("file_name", "line_no",
                         F.from_csv(F.col("line"), _CSV_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("file_name", "line_no", *[F.nullif(F.col("r." + f), F.lit("")).alias(f) for f in CSV_FIELDS])


def extract_with_position(event_csv: DataFrame) -> DataFrame:
    """The eleven-column extract plus ``file_name`` and ``line_no``."""
    rows = parse_event_lines(event_csv).where(F.col("artist").isNotNull())
    return rows.select("file_name", "line_no",
                       *[(F.col(n) if t == "string" else F.col(n).try_cast(t)).alias(n) for n, t in EXTRACT_FIELDS])


def event_extract(event_csv: DataFrame) -> DataFrame:
    """Rows that name an artist, eleven typed columns, repeated lines kept."""
    return extract_with_position(event_csv).drop("file_name", "line_no")


def sessions_table(extract: DataFrame) -> DataFrame:
    """One row per (session_id, item_in_session): artist, title and 32-bit length of the latest line."""
    rows = extract.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                          F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
                          F.col("length").cast("float").alias("song_length"), *_WIN_ORDER)
    return last_per_key(rows, ["session_id", "item_in_session"], _WIN_ORDER,
                        ["artist_name", "song_title", "song_length"])


def user_library_table(extract: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, item_in_session) with a known user."""
    rows = extract.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"), F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"), *_WIN_ORDER)
    return last_per_key(rows, ["user_id", "session_id", "item_in_session"], _WIN_ORDER,
                        ["artist_name", "song_title", "user_first_name", "user_last_name"])


def music_library_table(extract: DataFrame) -> DataFrame:
    """One row per (song_title, user_id); repeat listens collapse to the latest line's names."""
    rows = extract.where(F.col("song").isNotNull() & F.col("userId").isNotNull()).select(
        F.col("song").alias("song_title"), F.col("userId").alias("user_id"),
        F.col("firstName").alias("user_first_name"), F.col("lastName").alias("user_last_name"), *_WIN_ORDER)
    return last_per_key(rows, ["song_title", "user_id"], _WIN_ORDER, ["user_first_name", "user_last_name"])


def session_item(sessions: DataFrame, session_id: int, item: int) -> DataFrame:
    """Artist, title and length played at one position of one session."""
    return (sessions.where((F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item)))
            .select("artist_name", "song_title", "song_length"))


def session_playlist(user_library: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One user's session in play order with the user's names."""
    return (user_library.where((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
            .select("item_in_session", "artist_name", "song_title", "user_first_name", "user_last_name")
            .orderBy("item_in_session"))


def song_listeners(music_library: DataFrame, title: str) -> DataFrame:
    """Every user who listened to ``title`` (exact text), one row per user id."""
    return (music_library.where(F.col("song_title") == F.lit(title))
            .select("user_id", "user_first_name", "user_last_name"))


def file_date(col: str = "file_name"):
    """The ``YYYY-MM-DD`` date in a daily file name, as DATE."""
    return F.to_date(F.regexp_extract(F.col(col), r"(\d{4}-\d{2}-\d{2})", 1))


def sessions_last_write_wins(event_csv: DataFrame, run_date: str) -> DataFrame:
    """Sessions built from files before ``run_date``, then loaded with that day's files
    so a repeated (session, item) replaces the stored row."""
    d = F.to_date(F.lit(run_date))
    dated = event_csv.withColumn("_d", file_date())
    earlier = extract_with_position(dated.where(F.col("_d") < d).drop("_d"))
    batch = extract_with_position(dated.where(F.col("_d") == d).drop("_d"))
    target = sessions_table(earlier)
    batch_rows = batch.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                              F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
                              F.col("length").cast("float").alias("song_length"), *_WIN_ORDER)
    out = load_last_write_wins(target.withColumn("file_name", F.lit(None).cast("string"))
                               .withColumn("line_no", F.lit(None).cast("int")),
                               batch_rows, ["session_id", "item_in_session"], _WIN_ORDER)
    return out.select("session_id", "item_in_session", "artist_name", "song_title", "song_length")
