"""Cancellations: who is about to leave, and how many of each week's new users have left.

For the risk of leaving within a week, a logistic model learns from every earlier week: what users had done until its start, and
whether they cancelled in it.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import epoch_millis
from starloom.plans.music import CHURN_PAGE, PLAY_PAGE, known_users, plays, user_id
from starloom.session import checkpoint_dir

WEEK_MS = 7 * 24 * 3600 * 1000
# Pages counted in each week, by column.
WEEK_PAGES = {"plays": PLAY_PAGE, "adverts": "Roll Advert", "thumbs_down": "Thumbs Down", "thumbs_up": "Thumbs Up"}
FEATURES = ("plays", "adverts", "thumbs_down", "thumbs_up", "sessions", "earlier_plays", "idle_weeks", "paid")
# Pull of all weights towards 0; few cancellations support only small weights.
RIDGE = 0.01

log = logging.getLogger(__name__)


def _cutoff_ms(cutoff: str) -> int:
    return int(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp() * 1000)


def user_weeks(actions: DataFrame, cutoff_ms: int) -> DataFrame:
    """What each user had done by the start of each week, and whether they cancelled in it.

    Week 0 starts at the cutoff and has no ``cancelled``; week ``n`` starts ``n`` weeks before.
    A user has a row for every week after their first action until they cancel.
    """
    past = actions.where(F.col("ts") < cutoff_ms)
    week = F.floor((F.lit(cutoff_ms - 1) - F.col("ts")) / WEEK_MS).cast("int")
    active = past.groupBy("user_id", week.alias("week")).agg(
        *[F.count_if(F.col("page") == page).cast("double").alias(name) for name, page in WEEK_PAGES.items()],
        F.count_distinct("sessionId").cast("double").alias("sessions"),
        F.max(F.struct("ts", "sessionId", "itemInSession", "level"))["level"].alias("level"),
        F.max(F.col("page") == CHURN_PAGE).alias("cancels"))
    users = active.groupBy("user_id").agg(F.max("week").alias("first"), F.max(F.when(F.col("cancels"), F.col("week"))).alias("left"))
    start = F.coalesce(F.col("left") + 1, F.lit(0))
    weeks = (users.where(start <= F.col("first"))
             .select("user_id", "left", F.explode(F.sequence(start, F.col("first"))).alias("week")))
    so_far = Window.partitionBy("user_id").orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, 0)
    counts = {name: F.coalesce(F.col(name), F.lit(0.0)) for name in (*WEEK_PAGES, "sessions")}
    seen = F.when(F.col("sessions").isNotNull(), F.col("week"))
    level = F.last("level", ignorenulls=True).over(so_far)
    return (weeks.join(active, ["user_id", "week"], "left").select(
        "user_id", "week", *[F.log1p(c).alias(name) for name, c in counts.items()],
        F.log1p(F.sum(counts["plays"]).over(so_far) - counts["plays"]).alias("earlier_plays"),
        F.log1p((F.last(seen, ignorenulls=True).over(so_far) - F.col("week")).cast("double")).alias("idle_weeks"),
        F.coalesce((level == "paid").cast("double"), F.lit(0.0)).alias("paid"),
        F.when(F.col("week") > 0, F.coalesce(F.col("left") == F.col("week") - 1, F.lit(False)).cast("double")).alias("cancelled")))


def _risks(examples: DataFrame, current: DataFrame) -> DataFrame:
    """Current users with the chance that a logistic model gives, learned from earlier weeks.

    Tasks add up numbers in any order, so the last digits of a chance may differ between
    runs; risks are rounded well above them.
    """
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="cancelled", regParam=RIDGE, tol=1e-10, maxIter=200).fit(features.transform(examples))
    return (model.transform(features.transform(current))
            .withColumn("risk", F.round(vector_to_array("probability")[1], 6)))


def churn_risk(play_log: DataFrame, cutoff: str = "2024-03-25") -> DataFrame:
    """Each current user's ``risk`` of cancelling in the week from ``cutoff``, and whether they did (``churned``).

    Users are those seen before the cutoff who hadn't cancelled by then. Only log lines
    before the cutoff bear on a risk, and repeated ones count once. Without an earlier
    cancellation to learn from, every risk is 0.
    """
    checkpoint_dir(play_log.sparkSession)
    at = _cutoff_ms(cutoff)
    actions = (play_log.select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "page", "level")
               .where("user_id IS NOT NULL AND ts IS NOT NULL"))
    weeks = user_weeks(actions.distinct(), at).checkpoint()
    examples = weeks.where("week > 0")
    current = weeks.where("week = 0")
    learnable = not examples.where("cancelled = 1").isEmpty()
    scored = _risks(examples, current) if learnable else current.withColumn("risk", F.lit(0.0))
    churned = (actions.where((F.col("page") == CHURN_PAGE) & (F.col("ts") >= at) & (F.col("ts") < at + WEEK_MS))
               .select("user_id", F.lit(True).alias("churned")).distinct())
    return (scored.join(churned, "user_id", "left")
            .select("user_id", F.coalesce("churned", F.lit(False)).alias("churned"), "risk"))


def separation(risks: DataFrame) -> float | None:
    """The chance that a user who churned has a higher risk than one who didn't; null unless there are both."""
    if risks.select("churned").distinct().count() < 2:
        return None
    marked = risks.select("risk", F.col("churned").cast("double").alias("churned"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="churned", numBins=0).evaluate(marked)


def report_separation(risks: DataFrame) -> DataFrame:
    """Log how well the risks tell churned users from the others, and return the risks."""
    risks = risks.checkpoint()
    log.info("churned users have the higher risk in %s of all pairs with another user", separation(risks))
    return risks


def churn_by_cohort(play_log: DataFrame) -> DataFrame:
    """Users, cancellations and plays before them per week of registration and latest level.

    ``cohort_week`` is the Monday of a user's earliest registration, null when there is
    none. ``avg_plays_before_churn`` covers users who cancelled, also those without plays.
    """
    actions = known_users(play_log)
    users = actions.groupBy("userId").agg(
        F.trunc(F.to_date(epoch_millis(F.min("registration"))), "week").alias("cohort_week"),
        F.max(F.struct("ts", "sessionId", "itemInSession", "level"))["level"].alias("level"),
        F.min(F.when(F.col("page") == CHURN_PAGE, F.col("ts"))).alias("left_at"))
    before = (plays(actions).select("userId", "ts", "sessionId", "itemInSession")
              .join(users.where("left_at IS NOT NULL").select("userId", "left_at"), "userId").where("ts < left_at")
              .select("userId", "sessionId", "itemInSession").distinct().groupBy("userId").agg(F.count(F.lit(1)).alias("plays")))
    left = F.col("left_at").isNotNull()
    return (users.join(before, "userId", "left").groupBy("cohort_week", "level")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if(left).alias("churned"),
                 F.avg(F.when(left, F.coalesce("plays", F.lit(0)))).alias("avg_plays_before_churn"))
            .select("cohort_week", "level", "users", "churned", (F.col("churned") / F.col("users")).alias("churn_rate"), "avg_plays_before_churn"))
