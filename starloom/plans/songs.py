"""Songs and the plays around them: what is heard together, and what the catalogue lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.music import fact_plays_lookup, lookup_song, plays
from starloom.session import checkpoint_dir


# ----------------------------------------------------------------------------- heard together
def _first(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` best companions of each ``key``: most common sessions, then the rarer song, then the lower id."""
    order = Window.partitionBy(key).orderBy(F.desc("together"), "other_sessions", "other_song_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def songs_played_together(catalogue: DataFrame, play_log: DataFrame, k: int = 10, long_session: int = 1000) -> DataFrame:
    """For each played song, the ``k`` songs found in most of the sessions that hold it.

    Each play counts for its lowest exactly matching song id, and a session holds a song
    once. ``share`` is the part of the song's sessions that hold the companion too.

    Sessions of up to ``long_session`` songs are paired song by song. Longer ones, such as
    those of a machine that plays the whole catalogue, are not: songs held by the same
    long sessions have the same companions there, so they are compared as one set, of
    which only the first ``k`` + 1 songs can reach a list. Results don't depend on ``long_session``.
    """
    checkpoint_dir(play_log.sparkSession)
    held = (fact_plays_lookup(catalogue, play_log).where("song_id IS NOT NULL AND session_id IS NOT NULL")
            .select("session_id", "song_id").distinct().checkpoint())
    long = held.groupBy("session_id").count().where(F.col("count") > long_session).select("session_id")
    sessions = held.groupBy("song_id").agg(F.count(F.lit(1)).alias("sessions"))
    other_sessions = sessions.select(F.col("song_id").alias("other_song_id"), F.col("sessions").alias("other_sessions"))
    in_long = (held.join(long, "session_id", "left_semi").groupBy("song_id")
               .agg(F.sort_array(F.collect_list("session_id")).alias("long_sessions")))

    short = held.join(long, "session_id", "left_anti")
    pairs = (short.join(short.select("session_id", F.col("song_id").alias("other_song_id")), "session_id")
             .where(F.col("song_id") < F.col("other_song_id"))
             .groupBy("song_id", "other_song_id").agg(F.count(F.lit(1)).alias("in_short")))
    common = F.size(F.array_intersect("long_sessions", "other_long_sessions"))
    counted = (pairs.join(in_long, "song_id", "left")
               .join(in_long.toDF("other_song_id", "other_long_sessions"), "other_song_id", "left")
               .withColumn("together", F.col("in_short") + F.when(common > 0, common).otherwise(0)))
    both_ways = (counted.select("together", F.explode(F.array(
        F.struct(F.col("song_id").alias("a"), F.col("other_song_id").alias("b")),
        F.struct(F.col("other_song_id").alias("a"), F.col("song_id").alias("b")))).alias("p"))
        .select(F.col("p.a").alias("song_id"), F.col("p.b").alias("other_song_id"), "together"))
    near = _first(both_ways.join(other_sessions, "other_song_id"), "song_id", k)

    columns = ["song_id", "other_song_id", "together", "other_sessions"]
    far = _companions_in_long_sessions(in_long, other_sessions, k)
    # A pair of both kinds has its full count in ``near``, or is behind k others there.
    merged = (near.select(*columns).unionByName(far.select(*columns))
              .groupBy("song_id", "other_song_id", "other_sessions").agg(F.max("together").alias("together")))
    return (_first(merged, "song_id", k).join(sessions, "song_id")
            .select("song_id", "rank", "other_song_id", F.col("together").alias("sessions_together"),
                    (F.col("together") / F.col("sessions")).alias("share")))


def _companions_in_long_sessions(in_long: DataFrame, other_sessions: DataFrame, k: int) -> DataFrame:
    """Each song's first companions by common long sessions alone; a set of songs is named for its lowest id."""
    sets = in_long.groupBy("long_sessions").agg(F.min("song_id").alias("set_id"))
    members = in_long.join(sets, "long_sessions").select("set_id", "song_id")
    heads = _first(members.select("set_id", F.col("song_id").alias("other_song_id"), F.lit(0).alias("together"))
                   .join(other_sessions, "other_song_id"), "set_id", k + 1)
    at = sets.select("set_id", F.explode("long_sessions").alias("session_id"))
    meetings = (at.join(at.select(F.col("set_id").alias("other_set"), "session_id"), "session_id")
                .groupBy("set_id", "other_set").agg(F.count(F.lit(1)).alias("together")))
    lists = _first(meetings.join(heads.select(F.col("set_id").alias("other_set"), "other_song_id", "other_sessions"), "other_set"),
                   "set_id", k + 1)
    return members.join(lists, "set_id").where(F.col("song_id") != F.col("other_song_id"))


# ----------------------------------------------------------------------------- gaps
def _folded(text: str) -> Column:
    return F.lower(F.trim(text))


def catalogue_gaps(catalogue: DataFrame, play_log: DataFrame) -> DataFrame:
    """Played songs without an exact match in the catalogue, each with the nearest song there.

    The nearest has the same title and artist, apart from case and outer spaces, and the
    closest length. ``reason`` says what keeps the play from matching: the song is
    ``absent``, its ``length`` differs, or only its ``text`` does. A play without a length
    gets the lowest song id and no ``length_gap``.

    Closest lengths come from two passes over the sorted lengths of a song, so the work
    grows with the number of lengths and not with that of their pairs.
    """
    missed = lookup_song(plays(play_log), catalogue).where(F.col("song_id").isNull())
    gaps = missed.groupBy("artist", "song", "length").agg(
        F.count_distinct("sessionId", "itemInSession").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"))
    listed = (catalogue.select(_folded("title").alias("t"), _folded("artist_name").alias("a"), F.col("duration").alias("at"), "song_id")
              .where("t IS NOT NULL AND a IS NOT NULL AND song_id IS NOT NULL")
              .groupBy("t", "a", "at").agg(F.min("song_id").alias("song_id")))
    rows = gaps.select(_folded("song").alias("t"), _folded("artist").alias("a"), F.col("length").alias("at"),
                       F.struct("artist", "song", "length", "plays", "listeners").alias("gap"))
    both = rows.where("t IS NOT NULL AND a IS NOT NULL").unionByName(listed, allowMissingColumns=True)

    song = F.when(F.col("gap").isNull() & F.col("at").isNotNull(), F.struct(F.col("at").alias("duration"), "song_id"))
    listed_first = F.col("gap").isNotNull()
    below = Window.partitionBy("t", "a").orderBy("at", listed_first).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("t", "a").orderBy(F.desc("at"), listed_first).rowsBetween(Window.unboundedPreceding, 0)
    found = both.select("gap", F.min("song_id").over(Window.partitionBy("t", "a")).alias("lowest"),
                        F.last(song, ignorenulls=True).over(below).alias("below"),
                        F.last(song, ignorenulls=True).over(above).alias("above")).where("gap IS NOT NULL")
    candidate = lambda side: F.when(F.col(side).isNotNull(), F.struct(
        F.abs(F.col(f"{side}.duration") - F.col("gap.length")).alias("length_gap"), F.col(f"{side}.song_id").alias("song_id")))
    nearest = F.when(F.col("gap.length").isNotNull(), F.least(candidate("below"), candidate("above")))
    matched = found.select("gap.*", F.coalesce(nearest["song_id"], F.col("lowest")).alias("song_id"), nearest["length_gap"].alias("length_gap"))
    unnamed = rows.where("t IS NULL OR a IS NULL").select("gap.*", F.lit(None).cast("string").alias("song_id"),
                                                          F.lit(None).cast("double").alias("length_gap"))
    reason = F.when(F.col("song_id").isNull(), "absent").when(F.col("length_gap") == 0, "text").otherwise("length")
    return matched.unionByName(unnamed).select("artist", "song", "length", "plays", "listeners", reason.alias("reason"), "song_id", "length_gap")
