"""Approximate listener counts against exact counts; forecasts against a known trend."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starloom.plans import music_queries
from starloom.plans.forecast import backtest_damping, fit_trends, forecast_prices


def test_approx_listeners_within_five_percent_and_exact_when_small(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {(r.artist_id, r.year): r.nunique_users
             for r in music_queries.listeners_by_artist_year(spark, base).collect()}
    approx = {(r.artist_id, r.year): r.nunique_users_est
              for r in music_queries.listeners_by_artist_year_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n <= 10:
            assert approx[key] == n
        assert abs(approx[key] - n) <= 0.05 * n


def _series(spark, rows):
    return spark.createDataFrame(
        [("c1", "paper", "s", "retail", "normal", "USD", dt.date(2024, 3, 1) + dt.timedelta(days=d), p)
         for d, p in rows],
        "card_id string, online_paper string, store string, price_type string, card_type string, "
        "currency string, dt date, price double")


def test_trend_fit_matches_least_squares(spark):
    import numpy as np
    rows = [(0, 1.0), (1, 1.3), (3, 1.2), (7, 2.0), (8, None)]
    got = fit_trends(_series(spark, rows)).first()
    xs = np.array([0, 1, 3, 7], dtype=float)
    ys = np.array([1.0, 1.3, 1.2, 2.0])
    slope, _ = np.polyfit(xs, ys, 1)
    assert abs(got.slope_per_day - slope) < 1e-9
    assert (got.points, got.last_price) == (4, 2.0)


def test_linear_history_selects_full_trend_and_forecasts_it(spark):
    fact = _series(spark, [(d, 1.0 + 0.1 * d) for d in range(20)])
    damping, errors = backtest_damping(fact, 7)
    assert damping == 1.0 and errors[1.0] < 1e-9
    row = forecast_prices(fact, 7).first()
    assert row.forecast_dt == dt.date(2024, 3, 27)
    assert abs(row.forecast_price - (1.0 + 0.1 * 26)) < 1e-6


def test_flat_noisy_history_keeps_last_price(spark):
    fact = _series(spark, [(d, 5.0 + (0.3 if d % 2 else -0.3)) for d in range(20)])
    row = forecast_prices(fact, 3).first()
    assert row.forecast_price >= 0 and abs(row.forecast_price - 5.3) < 0.5
    assert fact.where(F.col("price") < 0).count() == 0


def test_price_moves_match_a_brute_force(spark, data_dir):
    from starloom.plans import card_queries
    from starloom.plans.forecast import SERIES

    base = os.path.join(data_dir, "sf0.001")
    fact = card_queries.all_prices_fact(spark, base).where(F.col("price").isNotNull()).toPandas()
    moves = []
    for key, g in fact.groupby(list(SERIES), dropna=False):
        g = g.sort_values("dt")
        prev = None
        for _, r in g.iterrows():
            if prev is not None:
                moves.append((r.store, r.card_type, abs(r.price - prev.price)))
            prev = r
    expected = {}
    for store, card_type, change in moves:
        expected.setdefault((store, card_type), []).append(round(change, 9))
    got = {}
    for r in card_queries.price_moves(spark, base, k=3).collect():
        got.setdefault((r.store, r.card_type), []).append(round(abs(r.change), 9))
    assert set(got) == set(expected)
    for key, changes in expected.items():
        assert sorted(got[key], reverse=True) == sorted(changes, reverse=True)[:3]


def test_session_lengths_match_exact_counts(spark, data_dir):
    import numpy as np
    base = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(os.path.join(base, "play_log.parquet"))
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != "")).toPandas()
    plays = plays.sort_values(["ts", "itemInSession"])
    sessions = plays.groupby(["userId", "sessionId"]).agg(plays=("ts", "size"), level=("level", "first"))
    got = {r.level: r for r in music_queries.session_lengths(spark, base).collect()}
    for level, g in sessions.groupby("level"):
        row = got[level]
        assert row.sessions == len(g) and row.plays == g.plays.sum()
        values = np.sort(g.plays.to_numpy())
        assert row.p50_plays == values[int(np.ceil(0.5 * len(values))) - 1]


def test_user_level_history_matches_a_brute_force(spark, data_dir):
    from starloom.plans import music

    base = os.path.join(data_dir, "odd")
    log = spark.read.parquet(os.path.join(base, "play_log.parquet"))
    plays = log.where((F.col("page") == "NextSong") & (F.col("userId") != "")).toPandas()
    plays["user_id"] = plays.userId.astype("int64")
    plays = plays.sort_values(["user_id", "ts", "sessionId", "itemInSession", "level"], na_position="first")
    expected = []
    for uid, g in plays.groupby("user_id"):
        runs = []
        prev = object()
        for r in g.itertuples():
            if r.level != prev:
                runs.append([r.level, r.ts])
                prev = r.level
        for i, (level, start) in enumerate(runs):
            end = runs[i + 1][1] if i + 1 < len(runs) else None
            expected.append((uid, level, start, end))
    got = [(r.user_id, r.level, int(r.valid_from.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 + 0.5),
            None if r.valid_to is None else int(r.valid_to.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 + 0.5))
           for r in music.user_level_history(log, partitions=7).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
