"""Card price forecasts from the daily price history.

Each price series (one catalogue card under one channel, store, price type and
card type) gets an ordinary least-squares slope of price over day number,
fitted from five sums accumulated by one grouped aggregate (Spark combines them
map-side, so a series never has to fit in one task). The forecast starts from
the series' last price and adds the slope times the horizon, damped by a factor
chosen by backtest: the last ``horizon_days`` of history are held out, each
candidate damping is scored by mean absolute error on them in one aggregate,
and the best one is used on the full history. Prices close to a random walk
select damping 0, the last-price forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

SERIES = ("card_id", "online_paper", "store", "price_type", "card_type", "currency")

# Trend dampings tried by the backtest; 0 forecasts the last price.
DAMPING_CANDIDATES = (0.0, 0.25, 0.5, 1.0)


def fit_trends(fact: DataFrame, until: str | None = None) -> DataFrame:
    """Least-squares slope and intercept of price over days since 1970 per series.

    ``until`` keeps only history up to that date (for held-out evaluation).
    """
    rows = fact.where(F.col("price").isNotNull())
    if until is not None:
        rows = rows.where(F.col("dt") <= F.to_date(F.lit(until)))
    x = F.datediff(F.col("dt"), F.lit("1970-01-01").cast("date")).cast("double")
    y = F.col("price")
    sums = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("points"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.max(F.struct(F.col("dt"), y.alias("price"))).alias("last"))
    n = F.col("points").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.abs(denom) > F.lit(1e-9), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return sums.select(*SERIES, "points", F.col("last.dt").alias("last_dt"), F.col("last.price").alias("last_price"),
                       slope.alias("slope_per_day"),
                       ((F.col("sy") - slope * F.col("sx")) / n).alias("intercept"))


def _projected(trends: DataFrame, target, damping) -> DataFrame:
    steps = F.datediff(target, F.col("last_dt")).cast("double")
    return F.greatest(F.col("last_price") + damping * F.col("slope_per_day") * steps, F.lit(0.0))


def backtest_damping(fact: DataFrame, horizon_days: int, candidates=DAMPING_CANDIDATES) -> tuple[float, dict]:
    """Mean absolute error of each damping on the last ``horizon_days`` held out; returns the best."""
    last = fact.agg(F.max("dt")).first()[0]
    if last is None:
        return 0.0, {}
    cutoff = F.date_sub(F.lit(last), horizon_days)
    history = fact.where(F.col("dt") <= cutoff)
    trends = fit_trends(history)
    actual = fact.where((F.col("dt") > cutoff) & F.col("price").isNotNull()).select(
        *SERIES, "dt", F.col("price").alias("actual"))
    j = trends.join(actual, list(SERIES))
    scores = j.agg(*[F.avg(F.abs(_projected(j, F.col("dt"), F.lit(d)) - F.col("actual"))).alias(f"d{i}")
                     for i, d in enumerate(candidates)]).first()
    errors = {d: scores[f"d{i}"] for i, d in enumerate(candidates) if scores[f"d{i}"] is not None}
    best = min(errors, key=lambda d: (errors[d], d)) if errors else 0.0
    return best, errors


def series_points(fact: DataFrame) -> DataFrame:
    """The priced points of every series, checkpointed to the shared checkpoint folder.

    The backtest reads the fact three times (last date, held-out scores, final
    fit); the checkpoint makes those reads of a compact projection instead of
    three recomputations of the feed flattening, and cuts the lineage so a lost
    executor does not restart the flattening.
    """
    from starloom.session import checkpoint_dir

    checkpoint_dir(fact.sparkSession)
    return fact.where(F.col("price").isNotNull()).select(*SERIES, "dt", "price").checkpoint(eager=True)


def forecast_prices(fact: DataFrame, horizon_days: int = 7, damping: float | None = None) -> DataFrame:
    """Forecast each series ``horizon_days`` after its last observed date (never below zero).

    ``damping`` defaults to the backtest's choice.
    """
    if damping is None:
        fact = series_points(fact)
        damping, _ = backtest_damping(fact, horizon_days)
    trends = fit_trends(fact)
    target = F.date_add(F.col("last_dt"), horizon_days)
    value = _projected(trends, target, F.lit(float(damping)))
    return trends.select(*SERIES, "points", "last_dt", "last_price", "slope_per_day",
                         F.lit(float(damping)).alias("damping"), target.alias("forecast_dt"),
                         F.round(value, 4).alias("forecast_price"))


def forecast_errors(prices: DataFrame, cutoff: str, horizon_days: int = 7) -> DataFrame:
    """How far forecasts made at ``cutoff`` miss the prices of the days after it, per store and days ahead.

    ``naive_error`` is the mean absolute error of repeating the last known price,
    ``forecast_error`` that of ``forecast_prices``, its damping included, learned from
    prices up to the cutoff only. Series without such a price aren't tested.
    """
    points = series_points(prices.fillna("", ["currency"]))
    day = F.lit(cutoff).cast("date")
    history = points.where(F.col("dt") <= day)
    damping, _ = backtest_damping(history, horizon_days)
    tested = (points.where((F.col("dt") > day) & (F.col("dt") <= F.date_add(day, horizon_days)))
              .join(fit_trends(history), list(SERIES)))
    miss = lambda forecast: F.avg(F.abs(forecast - F.col("price")))
    return (tested.groupBy("store", F.datediff("dt", day).alias("days_ahead"))
            .agg(F.count(F.lit(1)).alias("prices"), miss(F.col("last_price")).alias("naive_error"),
                 miss(_projected(tested, F.col("dt"), F.lit(float(damping)))).alias("forecast_error")))


def price_moves(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest day-over-day price moves per store and card type.

    Each series' consecutive observed prices are compared with ``lag`` over the
    series ordered by date (a series holds at most one price per day, so no window
    partition can grow past the length of the history). The top-k per store and
    card type is a ranked window that Spark trims map-side before its shuffle.
    """
    rows = fact.where(F.col("price").isNotNull()).select(*SERIES, "dt", "price")
    series = Window.partitionBy(*SERIES).orderBy("dt")
    moves = (rows.select("*", F.lag("dt").over(series).alias("prev_dt"), F.lag("price").over(series).alias("prev_price"))
             .where(F.col("prev_price").isNotNull())
             .withColumn("change", F.col("price") - F.col("prev_price"))
             .withColumn("change_pct", F.when(F.col("prev_price") != 0, F.col("change") / F.col("prev_price"))))
    rank = Window.partitionBy("store", "card_type").orderBy(
        F.desc(F.abs("change")), *[F.asc_nulls_first(c) for c in SERIES if c not in ("store", "card_type")], "dt")
    return (moves.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("store", "card_type", "rank", "card_id", "online_paper", "price_type", "currency",
                    "prev_dt", "dt", "prev_price", "price", "change", "change_pct"))
