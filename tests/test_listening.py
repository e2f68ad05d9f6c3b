"""Songs heard together, gaps of the catalogue and churn risks, on rows that the tests make up."""

import datetime as dt
import random

import duckdb
import pytest

from starloom.plans import churn, songs
from starloom.plans.reference_sql import reference_sql
from tests.helpers import rows

CATALOGUE = "song_id string, title string, artist_name string, artist_id string, duration double"
LOG = ("ts long, userId string, sessionId long, itemInSession long, page string, level string, song string, artist string, "
       "length double, location string, userAgent string")


def _play(session, song, item=0, artist="A", length=100.0, user="1", ts=1000):
    return (ts, user, session, item, "NextSong", "free", song, artist, length, None, None)


@pytest.mark.parametrize("long_session", [0, 1, 4, 8, 1000])
def test_companions_do_not_depend_on_how_long_sessions_are_counted(spark, tmp_path, long_session):
    # Made-up sessions: some hold nearly all songs, some one, some repeat songs.
    rng = random.Random(5)
    titles = [f"t{i:02d}" for i in range(24)]
    catalogue = spark.createDataFrame([(f"S{t}", t, "A", "a", 100.0) for t in titles], CATALOGUE)
    log = []
    for session in range(30):
        for item, t in enumerate(rng.choices(titles, k=rng.choice([1, 3, 6, 12, 60]))):
            log.append(_play(session, t, item))
    play_log = spark.createDataFrame(log + log[:9], LOG)
    catalogue.write.parquet(f"{tmp_path}/song_catalogue.parquet")
    play_log.write.parquet(f"{tmp_path}/play_log.parquet")
    con = duckdb.connect()
    for t in ("song_catalogue", "play_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tmp_path}/{t}.parquet/*.parquet')")
    expected = rows(con.execute(reference_sql("songs_played_together")).fetchall())
    assert rows(songs.songs_played_together(catalogue, play_log, long_session=long_session).collect()) == expected


def test_gaps_find_the_nearest_length_and_name_the_reason(spark):
    catalogue = spark.createDataFrame([
        ("S3", "Song", "A", "a", 90.0), ("S2", "song ", "a", "a", 110.0), ("S1", "SONG", "A", "a", 200.0),
        ("S1", "SONG", "A", "a", 200.0), ("S9", "Exact", "A", "a", 5.0)], CATALOGUE)
    play_log = spark.createDataFrame([
        _play(1, "Song", 0, length=100.0), _play(1, "Song", 0, length=100.0), _play(2, "Song", 0, length=100.0, user=""),
        _play(1, " song", 1, length=90.0), _play(1, "Song", 2, length=None), _play(1, "Song", 3, length=1000.0),
        _play(1, "Other", 4), _play(1, None, 5), _play(1, "Exact", 6, length=5.0)], LOG)
    got = {(r.song, r.length): tuple(r)[3:] for r in songs.catalogue_gaps(catalogue, play_log).collect()}
    assert got == {
        ("Song", 100.0): (2, 1, "length", "S2", 10.0),
        (" song", 90.0): (1, 1, "text", "S3", 0.0),
        ("Song", None): (1, 1, "length", "S1", None),
        ("Song", 1000.0): (1, 1, "length", "S1", 800.0),
        ("Other", 100.0): (1, 1, "absent", None, None),
        (None, 100.0): (1, 1, "absent", None, None)}


CUTOFF = int(dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc).timestamp() * 1000)
DAY = 24 * 3600 * 1000


def _habits(users=240, seed=3):
    """Made-up log lines: users play daily for weeks, and those who play most tend to cancel."""
    rng = random.Random(seed)
    log = []
    for user in range(users):
        keen = user % 4 == 0
        leaves = CUTOFF + rng.randrange(-28, 7) * DAY + 7 if keen and rng.random() < 0.8 else None
        for day in range(-35, 7):
            at = CUTOFF + day * DAY
            if leaves and at > leaves:
                break
            log += [(at + i, str(user), user * 100 + day, i, "NextSong", "paid") for i in range(6 if keen else 1)]
        if leaves:
            log.append((leaves, str(user), user * 100, 99, "Cancellation Confirmation", "paid"))
    return log


ACTIONS = "ts long, userId string, sessionId long, itemInSession long, page string, level string"


def _risks(spark, log):
    return {r.user_id: r.risk for r in churn.churn_risk(spark.createDataFrame(log, ACTIONS)).collect()}


def test_risks_separate_and_ignore_the_future_repeats_and_order(spark):
    log = _habits()
    scored = churn.churn_risk(spark.createDataFrame(log, ACTIONS)).cache()
    assert churn.separation(scored) > 0.8
    risks = {r.user_id: r.risk for r in scored.collect()}
    assert all(0 <= r <= 1 for r in risks.values())
    left = {int(u) for ts, u, _, _, page, _ in log if page.startswith("Cancel") and ts < CUTOFF}
    assert set(risks) == set(range(240)) - left
    past = [r for r in log if r[0] < CUTOFF]
    later = [(CUTOFF, str(u), 1, 1, "Cancellation Confirmation", "free") for u in range(0, 240, 7)]
    shuffled = past + past[::5] + later
    random.Random(1).shuffle(shuffled)
    assert _risks(spark, shuffled) == risks


def test_risks_are_equal_without_a_cancellation_to_learn_from(spark):
    log = [r for r in _habits(20) if r[4] == "NextSong"] + [(1, "", 1, 1, "Home", None), (1, None, 1, 1, None, None)]
    assert len(set(_risks(spark, log).values())) == 1
    assert _risks(spark, log[:0]) == {}
