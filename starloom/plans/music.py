"""Music-play warehouse: plays, song catalogue, dimensions, facts and listener queries.

Inputs are the raw ``song_catalogue`` (one record per landed song file) and
``play_log`` (one JSON log line per user action). Functions take and return
DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    calendar_parts, cleanse_frame, epoch_millis, epoch_seconds, hash_key, is_weekday,
    timestamp_text, weekday_monday0, weekday_sunday0,
)
from starloom.operators.joins import join_case_insensitive, join_rounded, lookup_first_match
from starloom.operators.pick import first_per_key, last_per_key

PLAY_PAGE = "NextSong"
PLAY_ORDER = ("ts", "sessionId", "itemInSession")
FACT_COLUMNS = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")
USER_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level")
ARTIST_COLUMNS = ("artist_id", "name", "location", "latitude", "longitude")


# ----------------------------------------------------------------------------- inputs
def plays(play_log: DataFrame) -> DataFrame:
    """Play actions: log lines whose page is exactly ``NextSong``."""
    return play_log.where(F.col("page") == F.lit(PLAY_PAGE))


def user_id(col: str = "userId"):
    """Digits of a user id as BIGINT; empty text gives null."""
    return F.col(col).try_cast("bigint")


def known_users(df: DataFrame, col: str = "userId") -> DataFrame:
    """Rows of logged-in users (non-empty id)."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit("")))


# ----------------------------------------------------------------------------- dimensions
def dim_songs(catalogue: DataFrame) -> DataFrame:
    """Distinct song records with a song id; values unchanged."""
    return (catalogue.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def _artist_attrs(df: DataFrame) -> DataFrame:
    return df.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                     F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def dim_artists_first(catalogue: DataFrame) -> DataFrame:
    """Each artist's version from its row with the lowest song id."""
    rows = catalogue.where(F.col("artist_id").isNotNull())
    picked = first_per_key(rows, ["artist_id"], ["song_id"],
                           ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return _artist_attrs(picked)


def dim_artists_distinct(catalogue: DataFrame) -> DataFrame:
    """Every distinct version of each artist with a non-null id."""
    return _artist_attrs(catalogue.where(F.col("artist_id").isNotNull())).distinct()


def dim_artists_latest(catalogue: DataFrame) -> DataFrame:
    """Each artist's version from its song with the greatest year, then greatest song id."""
    rows = catalogue.where(F.col("artist_id").isNotNull())
    picked = last_per_key(rows, ["artist_id"], ["year", "song_id"],
                          ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return _artist_attrs(picked)


def dim_users_upsert(play_log: DataFrame) -> DataFrame:
    """First-seen names and gender per listener, with the level of their last play."""
    p = known_users(plays(play_log)).withColumn("user_id", user_id())
    order = [F.col(c) for c in PLAY_ORDER]
    first_order = F.struct(*order, "firstName", "lastName", "gender")
    last_order = F.struct(*order, "level")
    agg = p.groupBy("user_id").agg(
        F.min_by(F.struct("firstName", "lastName", "gender"), first_order).alias("f"),
        F.max_by(F.col("level"), last_order).alias("level"))
    return agg.select("user_id", F.col("f.firstName").alias("first_name"), F.col("f.lastName").alias("last_name"),
                      F.col("f.gender").alias("gender"), "level")


def dim_users_distinct(play_log: DataFrame) -> DataFrame:
    """Every distinct version of each logged-in user over all pages."""
    return (known_users(play_log)
            .select(user_id().alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level").distinct())


def dim_users_latest(play_log: DataFrame) -> DataFrame:
    """All attributes from each user's latest play (ts, then session, then item)."""
    p = known_users(plays(play_log)).withColumn("user_id", user_id())
    picked = last_per_key(p, ["user_id"], list(PLAY_ORDER), ["firstName", "lastName", "gender", "level"])
    return picked.select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                         "gender", "level")


def time_rows(start_times: DataFrame, weekday: str = "monday0") -> DataFrame:
    """One row per distinct ``start_time`` with hour, day, ISO week, month, year and weekday.

    ``weekday`` is ``monday0`` (Monday = 0), ``sunday0`` (Sunday = 0) or
    ``workday`` (true from Monday to Friday).
    """
    st = start_times.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    parts = calendar_parts("start_time")
    wd = {"monday0": weekday_monday0, "sunday0": weekday_sunday0, "workday": is_weekday}[weekday]("start_time")
    return st.select("start_time", *[v.alias(k) for k, v in parts.items()], wd.alias("weekday"))


def dim_time(play_log: DataFrame) -> DataFrame:
    """Every distinct play instant (millisecond precision) with calendar parts, Monday = 0."""
    return time_rows(plays(play_log).select(epoch_millis("ts").alias("start_time")), "monday0")


# ----------------------------------------------------------------------------- facts
def _fact_select(df: DataFrame, start_time, extra=()) -> DataFrame:
    return df.select(start_time.alias("start_time"), user_id().alias("user_id"), "level", "song_id", "artist_id",
                     F.col("sessionId").alias("session_id"), *extra, "location",
                     F.col("userAgent").alias("user_agent"))


def lookup_song(play_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays with ``song_id`` and ``artist_id`` of the lowest song id matching title, artist and length exactly, or nulls."""
    return lookup_first_match(
        play_rows, catalogue.select("title", "artist_name", "duration", "song_id", "artist_id"),
        [("song", "title"), ("artist", "artist_name"), ("length", "duration")],
        pick=["song_id", "artist_id"], order=["song_id"])


def fact_plays_lookup(catalogue: DataFrame, play_log: DataFrame) -> DataFrame:
    """One row per play line; ids of the lowest exactly matching song id, or nulls."""
    matched = lookup_song(plays(play_log), catalogue)
    return _fact_select(matched, epoch_millis("ts"), [F.col("itemInSession").alias("item_in_session")])


def matched_plays_ci(play_log: DataFrame, catalogue: DataFrame, require_user: bool = True) -> DataFrame:
    """Plays paired with every catalogue row matching lower-cased song and artist and exact length."""
    p = plays(play_log)
    if require_user:
        p = known_users(p)
    p = p.select("ts", "userId", "sessionId", "itemInSession", "song", "artist", "length")
    songs = catalogue.select("title", "artist_name", "duration", "artist_id")
    return join_case_insensitive(p, songs, [("song", "title"), ("artist", "artist_name")], [("length", "duration")])


def yearly_listeners(catalogue: DataFrame, play_log: DataFrame, artist_id: str) -> DataFrame:
    """Distinct users per UTC year who played songs of one artist.

    The catalogue is cut to the artist before the join, so only that artist's
    songs are matched against the plays.
    """
    songs = catalogue.where(F.col("artist_id") == F.lit(artist_id))
    m = matched_plays_ci(play_log, songs)
    return (m.groupBy(F.year(epoch_millis("ts")).cast("int").alias("year"))
            .agg(F.count_distinct("userId").alias("nunique_users")))


def listeners_by_artist_year(catalogue: DataFrame, play_log: DataFrame) -> DataFrame:
    """Distinct listeners and distinct plays of every artist per UTC year."""
    m = matched_plays_ci(play_log, catalogue.where(F.col("artist_id").isNotNull()))
    return (m.groupBy("artist_id", F.year(epoch_millis("ts")).cast("int").alias("year"))
            .agg(F.count_distinct("userId").alias("nunique_users"),
                 F.count_distinct("sessionId", "itemInSession").alias("plays")))


def listeners_by_artist_year_approx(catalogue: DataFrame, play_log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per artist and year from mergeable HLL sketches.

    Sketches are built per artist, year and day, then merged to the year, so a
    dashboard can store the day sketches and merge any range. With ``lg_config_k``
    14 the relative standard error is about 0.8 %.
    """
    m = matched_plays_ci(play_log, catalogue.where(F.col("artist_id").isNotNull()))
    m = m.select("artist_id", F.year(epoch_millis("ts")).cast("int").alias("year"),
                 F.to_date(epoch_millis("ts")).alias("day"), "userId")
    daily = m.groupBy("artist_id", "year", "day").agg(F.hll_sketch_agg("userId", lg_config_k).alias("sk"))
    return (daily.groupBy("artist_id", "year").agg(F.hll_union_agg("sk").alias("sk"))
            .select("artist_id", "year", F.hll_sketch_estimate("sk").cast("double").alias("nunique_users_est")))


def songs_by_artist(catalogue: DataFrame, name_lower: str) -> DataFrame:
    """Songs of the artists whose lower-cased name equals ``name_lower``."""
    artists = dim_artists_distinct(catalogue).where(F.lower("name") == F.lit(name_lower))
    songs = dim_songs(catalogue)
    return (songs.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("title", "song_id", "artist_id", "artist", "year", F.col("duration").alias("song_length"))
            .distinct())


def songplay_key(session_col: str, start_time_col: str):
    """Hashed fact key: MD5 of the session id followed by the start second as text."""
    return hash_key(F.col(session_col).cast("string"), timestamp_text(start_time_col))


def songplay_key_collisions(play_log: DataFrame) -> DataFrame:
    """Hashed keys shared by two or more distinct plays of one session and second."""
    p = plays(play_log).select(F.col("sessionId").alias("session_id"),
                               epoch_seconds("ts").alias("start_time"), "itemInSession")
    p = p.withColumn("songplay_id", songplay_key("session_id", "start_time"))
    return (p.groupBy("songplay_id", "session_id", "start_time")
            .agg(F.count_distinct("itemInSession").alias("plays"))
            .where(F.col("plays") >= 2)
            .select("songplay_id", "session_id", "start_time", "plays"))


def songplay_rollup(play_log: DataFrame) -> DataFrame:
    """Plays and distinct listeners rolled up by year, month, day and level."""
    p = plays(play_log)
    t = epoch_millis("ts")
    p = p.select(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
                 F.dayofmonth(t).cast("int").alias("day"), "level",
                 F.when(F.col("userId") != F.lit(""), F.col("userId")).alias("listener"))
    return (p.rollup("year", "month", "day", "level")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("listener").alias("listeners"),
                 (F.grouping("year") + F.grouping("month") + F.grouping("day") + F.grouping("level"))
                 .cast("int").alias("rolled_up"))
            .select("year", "month", "day", "level", "rolled_up", "plays", "listeners"))


# ----------------------------------------------------------------------------- staging
STAGED_EVENT_NAMES = {
    "artist": "artist", "auth": "auth", "firstName": "first_name", "gender": "gender",
    "itemInSession": "item_in_session", "lastName": "last_name", "length": "length", "level": "level",
    "location": "location", "method": "method", "page": "page", "registration": "registration",
    "sessionId": "session_id", "song": "song", "status": "status", "ts": "ts", "userAgent": "user_agent",
}


def stage_play_log(play_log: DataFrame) -> DataFrame:
    """Typed, cleansed events: snake-case names, text cleansed, ``user_id`` as BIGINT."""
    string_cols = {f.name for f in play_log.schema.fields if f.dataType.simpleString() == "string"}
    cols = [(dst, F.col(src), 256 if src in string_cols else None) for src, dst in STAGED_EVENT_NAMES.items()]
    cols.append(("user_id", F.regexp_extract(F.col("userId"), r"^\s*(\d+)", 1).try_cast("bigint"), None))
    cols.append(("source_file", F.col("source_file"), 256))
    return cleanse_frame(play_log, cols)


def stage_song_catalogue(catalogue: DataFrame) -> DataFrame:
    """Catalogue fields by name with text cleansed as for staged events."""
    names = ["song_id", "num_songs", "title", "artist_id", "artist_name", "artist_location",
             "artist_latitude", "artist_longitude", "duration", "year"]
    string_cols = {f.name for f in catalogue.schema.fields if f.dataType.simpleString() == "string"}
    return cleanse_frame(catalogue, [(n, F.col(n), 256 if n in string_cols else None) for n in names])


# ----------------------------------------------------------------------------- star variants
def fact_matched_distinct(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Staged events (any page) paired case-insensitively with staged songs, distinct over fact columns."""
    e = events.select("ts", "user_id", "level", "song", "artist", "length", "session_id", "location", "user_agent")
    s = songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    j = join_case_insensitive(e, s, [("song", "title"), ("artist", "artist_name")], [("length", "duration")])
    return j.select(epoch_millis("ts").alias("start_time"), "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent").distinct()


def fact_hashed(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Staged plays left-joined to staged songs on exact text and lengths rounded to whole seconds.

    ``songplay_id`` is the session-and-second hash; it need not be unique.
    """
    p = staged_events.where(F.col("page") == F.lit(PLAY_PAGE)).select(
        "ts", "user_id", "level", "song", "artist", "length", "session_id", "item_in_session", "location", "user_agent")
    s = staged_songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    j = join_rounded(p, s, [("song", "title"), ("artist", "artist_name")], [("length", "duration")], "left")
    j = j.withColumn("start_time", epoch_seconds("ts"))
    return j.select(songplay_key("session_id", "start_time").alias("songplay_id"), "start_time", "user_id", "level",
                    "song_id", "artist_id", "session_id", "location", "user_agent", "item_in_session", "ts")


def staged_users_latest(staged_events: DataFrame) -> DataFrame:
    """Users from staged plays, all attributes from the latest play by ts, session, item."""
    p = staged_events.where((F.col("page") == F.lit(PLAY_PAGE)) & F.col("user_id").isNotNull())
    picked = last_per_key(p, ["user_id"], ["ts", "session_id", "item_in_session"],
                          ["first_name", "last_name", "gender", "level"])
    return picked.select(*USER_COLUMNS)


def lake_matched_plays(catalogue: DataFrame, play_log: DataFrame) -> DataFrame:
    """Plays (second precision) paired with every case-insensitively matching catalogue row."""
    p = plays(play_log)
    songs = catalogue.select("title", "artist_name", "duration", "song_id", "artist_id")
    j = join_case_insensitive(p, songs, [("song", "title"), ("artist", "artist_name")], [("length", "duration")])
    return j.select(epoch_seconds("ts").alias("start_time"), user_id().alias("user_id"), "level", "song_id",
                    "artist_id", F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), "location",
                    F.col("userAgent").alias("user_agent"))


def session_lengths(play_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Session sizes and durations per subscription level.

    A session is a logged-in user's (userId, sessionId); its level is the level of
    its first play. Sessions are aggregated first (a heavy user splits into many
    small groups), then each level gets its session count, plays and approximate
    median and 90th percentile of plays and minutes (bounded-memory sketches).
    """
    p = known_users(plays(play_log))
    per_session = p.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("plays"),
        ((F.max("ts") - F.min("ts")) / F.lit(60000.0)).alias("minutes"),
        F.min_by("level", F.struct("ts", "itemInSession")).alias("level"))
    q = F.array(F.lit(0.5), F.lit(0.9))
    return (per_session.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("plays"),
        F.avg("plays").alias("avg_plays"),
        F.percentile_approx("plays", q, accuracy).alias("_pp"),
        F.percentile_approx("minutes", q, accuracy).alias("_pm"))
        .select("level", "sessions", "plays", "avg_plays",
                F.col("_pp")[0].alias("p50_plays"), F.col("_pp")[1].alias("p90_plays"),
                F.col("_pm")[0].alias("p50_minutes"), F.col("_pm")[1].alias("p90_minutes")))


def user_level_history(play_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each logged-in user's subscription-level history as validity intervals.

    One row per run of consecutive plays at the same level (plays ordered by ts,
    session, item): ``valid_from`` is the run's first play, ``valid_to`` the next
    run's first play (null for the current run). Neighbouring plays are found
    with range-partitioned ``adjacent_values``, so the heaviest user is split over
    many tasks instead of one window partition.
    """
    from starloom.operators.keys import adjacent_values

    p = known_users(plays(play_log)).select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "level")
    order = ["ts", "sessionId", "itemInSession", "level"]
    with_prev = adjacent_values(p, "user_id", order, ["level"], "prev", partitions)
    starts = with_prev.where(F.col("adj_key").isNull() | ~F.col("adj_level").eqNullSafe(F.col("level")))
    starts = starts.select("user_id", "ts", "sessionId", "itemInSession", "level")
    with_next = adjacent_values(starts, "user_id", order, ["ts"], "next", partitions)
    return with_next.select("user_id", "level", epoch_millis("ts").alias("valid_from"),
                            epoch_millis("adj_ts").alias("valid_to"),
                            F.col("adj_key").isNull().alias("is_current"))


# ----------------------------------------------------------------------------- engagement
# Pages counted per user in the engagement table, by output column.
ENGAGEMENT_PAGES = {
    "thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist",
    "friend_adds": "Add Friend", "adverts": "Roll Advert", "upgrades": "Submit Upgrade",
    "downgrades": "Submit Downgrade", "errors": "Error",
}
# The page a user reaches when they cancel their account.
CHURN_PAGE = "Cancellation Confirmation"


def user_engagement(play_log: DataFrame) -> DataFrame:
    """One row per logged-in user: activity span, plays, sessions, page counts and churn.

    ``level`` is the level on the user's latest action (by ts, session, item);
    ``churned_at`` is the first cancellation confirmation. Every measure is a
    mergeable aggregate keyed by user, so Spark combines map-side and a user
    holding a large share of the log reaches its reducer as one partial row per
    task. ``sessions`` is an exact distinct count, planned as a grouping on
    (user, session) first.
    """
    rows = known_users(play_log).withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    page = F.col("page")
    counts = [F.count_if(page == F.lit(p)).alias(name) for name, p in ENGAGEMENT_PAGES.items()]
    out = rows.groupBy("user_id").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.max(F.struct("ts", "sessionId", "itemInSession", "level")).alias("_latest"),
        F.count_if(page == F.lit(PLAY_PAGE)).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        *counts,
        F.min(F.when(page == F.lit(CHURN_PAGE), F.col("ts"))).alias("_churn"))
    return out.select(
        "user_id", epoch_millis("_first").alias("first_seen"), epoch_millis("_last").alias("last_seen"),
        F.col("_latest.level").alias("level"), "plays", "sessions", *ENGAGEMENT_PAGES,
        F.col("_churn").isNotNull().alias("churned"), epoch_millis("_churn").alias("churned_at"))


def top_songs_per_day(catalogue: DataFrame, play_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played catalogue songs of each UTC day, with distinct listeners.

    Each play counts for at most one song: the lowest song id whose title,
    artist name and duration match exactly. Plays are first aggregated per day
    and song; the per-day ranking is a ``row_number`` filtered to ``k``, which
    Spark limits per task before the shuffle, so a day never gathers all its
    songs in one task. Ties: more listeners, then lower song id.
    """
    from pyspark.sql import Window

    matched = lookup_song(plays(play_log), catalogue)
    daily = (matched.where(F.col("song_id").isNotNull())
             .groupBy(F.to_date(epoch_millis("ts")).alias("day"), "song_id", "artist_id")
             .agg(F.max("song").alias("title"), F.max("artist").alias("artist_name"),
                  F.count(F.lit(1)).alias("plays"),
                  F.count_distinct(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("listeners")))
    rank = Window.partitionBy("day").orderBy(F.desc("plays"), F.desc("listeners"), F.asc("song_id"),
                                             F.asc_nulls_first("artist_id"))
    return (daily.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("day", "rank", "song_id", "artist_id", "title", "artist_name", "plays", "listeners"))
