"""What stored profiles and events say about people: linked accounts, growth, return and reach."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptally.config import work_dir
from snaptally.functions.payload import strip_space
from snaptally.operators.components import connected_components
from snaptally.operators.joins import join_to_unique
from snaptally.sinks.scratch import scratch_tables
from snaptally.sinks.stores import write_new_table
from snaptally.sources.tables import read_events, read_resources, read_users


def linked_user_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an email address, directly or over other accounts, as one person.

    Every profile version counts. ``personId`` is the least account id of the person.
    """
    users = read_users(spark, root).where(F.col("userId").isNotNull())
    address = F.lower(strip_space(F.col("email")))
    with scratch_tables(spark, "linked_user_accounts") as stored:
        used = stored(
            users.select("userId", address.alias("address")).where(F.col("address").contains("@")).distinct(), "addresses"
        )
        # Each account is linked with the first one of its address, not with all.
        first = used.groupBy("address").agg(F.min("userId").alias("b"))
        links = join_to_unique(used, first, "address").select(F.col("userId").alias("a"), "b")
        people = connected_components(links, stored)
        accounts = stored(
            users.select("userId")
            .distinct()
            .join(people.withColumnRenamed("node", "userId"), "userId", "left")
            .select("userId", F.coalesce("least", "userId").alias("personId")),
            "accounts",
        )
        sizes = accounts.groupBy("personId").agg(F.count(F.lit(1)).alias("accounts"))
        result = join_to_unique(accounts, sizes, "personId").select("userId", "personId", "accounts")
        return write_new_table(result, work_dir(spark, "linked_user_accounts"))


def weekly_user_growth(spark: SparkSession, root: str) -> DataFrame:
    """Active users per week, split into new, retained and returned ones, and those lost since the week before."""
    events = read_events(spark, root)
    week = F.to_date(F.date_trunc("week", "eventProcessingTime")).alias("week")
    calendar = events.agg(F.min(week).alias("first"), F.max(week).alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    active = events.where(F.col("userId").isNotNull()).select("userId", week).distinct()
    of_user = Window.partitionBy("userId").orderBy("week")
    before, after = F.lag("week").over(of_user), F.lead("week").over(of_user)
    steps = active.select(
        "week",
        F.when(before.isNull(), "new_users")
        .when(before == F.date_sub("week", 7), "retained")
        .otherwise("returned")
        .alias("change"),
        F.coalesce(after != F.date_add("week", 7), F.lit(True)).alias("leaves"),
    )
    counts = steps.groupBy("week").agg(
        F.count(F.lit(1)).alias("active"),
        *[F.count_if(F.col("change") == c).alias(c) for c in ("new_users", "retained", "returned")],
    )
    lost = steps.where("leaves").groupBy(F.date_add("week", 7).alias("week")).agg(F.count(F.lit(1)).alias("lost"))
    return (
        calendar.join(counts, "week", "left")
        .join(lost, "week", "left")
        .select("week", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "new_users", "retained", "returned", "lost")])
    )


TRAINING_PERIODS = 4
FEATURES = ["recency", "last_period", "period_before", "total", "active_share", "tenure"]


def _activity_before(events: DataFrame, as_of: Column, seconds: int, periods: int) -> DataFrame:
    """What each user had done by ``as_of`` (``cutoff`` 0) and by the ends of earlier periods (1, 2, ...).

    ``came_back`` says whether the user was active in the period after the cutoff.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("eventProcessingTime"), as_of) / (1e6 * seconds)
    per_period = (
        events.select("userId", age.alias("age"))
        .groupBy("userId", F.ceil(F.col("age")).cast("int").alias("period"))  # 1: the last one before as_of
        .agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("youngest"), F.max("age").alias("oldest"))
    )
    cutoffs = F.sequence(F.lit(0), F.least(F.col("period"), F.lit(periods)))
    seen = per_period.select("*", F.explode(cutoffs).alias("cutoff"))
    is_before = F.col("period") > F.col("cutoff")

    def events_in(back: int) -> Column:
        return F.log1p(F.sum(F.when(F.col("period") == F.col("cutoff") + back, F.col("n")).otherwise(0)))

    tenure = F.max("oldest") - F.first("cutoff")
    return (
        seen.groupBy("userId", "cutoff")
        .agg(
            F.max(~is_before).alias("came_back"),
            F.count_if(is_before).alias("active_periods"),
            (F.min(F.when(is_before, F.col("youngest"))) - F.first("cutoff")).alias("recency"),
            events_in(1).alias("last_period"),
            events_in(2).alias("period_before"),
            F.log1p(F.sum(F.when(is_before, F.col("n")).otherwise(0))).alias("total"),
            tenure.alias("tenure"),
        )
        .where("active_periods > 0")
        .withColumn("active_share", F.col("active_periods") / F.greatest(F.ceil("tenure"), F.lit(1)))
    )


def user_return_forecast(
    spark: SparkSession, root: str, horizon_days: int = 7, as_of: dt.datetime | None = None
) -> DataFrame:
    """The chance that each user active before ``as_of`` comes back within the horizon.

    A logistic model learns from the periods before ``as_of``: what users had done
    by the start of each, and whether they were active in it. ``as_of`` defaults to
    one horizon before the end of the last day. ``returned`` tells what happened,
    where the events reach that far. Without any earlier period to learn from,
    every chance is one half.
    """
    events = read_events(spark, root)
    last = events.agg(F.max("eventProcessingTime")).first()[0] or dt.datetime(1970, 1, 1)
    end = dt.datetime.combine(last.date(), dt.time()) + dt.timedelta(days=1)
    horizon = dt.timedelta(days=horizon_days)
    as_of = as_of or end - horizon
    cutoff, until = (F.lit(t.isoformat()).cast("timestamp_ntz") for t in (as_of, as_of + horizon))
    known = events.where(F.col("userId").isNotNull()).select("userId", "eventProcessingTime")
    at = F.col("eventProcessingTime")

    with scratch_tables(spark, "user_return_forecast") as stored:
        activity = stored(
            _activity_before(known.where(at < cutoff), cutoff, int(horizon.total_seconds()), TRAINING_PERIODS), "activity"
        )
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            activity.withColumn("label", F.col("came_back").cast("double"))
        )
        past, now = rows.where("cutoff > 0"), rows.where("cutoff = 0")
        labels = past.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("yes")).first()
        if 0 < labels.yes < labels.n:
            model = LogisticRegression(maxIter=50).fit(past.select("features", "label"))
            scored = model.transform(now).withColumn("chance", vector_to_array("probability")[1])
        else:
            scored = now.withColumn("chance", F.lit((labels.yes + 1) / (labels.n + 2)))
        came = known.where((at >= cutoff) & (at < until)).select("userId").distinct().withColumn("came", F.lit(True))
        returned = F.coalesce("came", F.lit(False)) if as_of + horizon <= end else F.lit(None).cast("boolean")
        result = scored.join(came, "userId", "left").select(
            "userId", F.col("chance").alias("probability"), returned.alias("returned")
        )
        return write_new_table(result, work_dir(spark, "user_return_forecast"))


PLAN_SCHEMA = "place int, resourceId string, new_users long, reached long, share double"


def plan_promotion_reach(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Up to ``k`` resources that together reach the most users, each chosen for the users it adds.

    Users are taken out once a chosen resource reaches them, so every round reads
    less than the one before. Ties go to the least resource id, and the plan ends
    when no resource adds a user.
    """
    candidates = read_resources(spark, root).select("resourceId").distinct()
    events = read_events(spark, root).where(F.col("userId").isNotNull())
    plan, reached = [], 0
    with scratch_tables(spark, "promotion_reach") as stored:
        links = stored(events.select("resourceId", "userId").distinct().join(candidates, "resourceId"), "links_0")
        everyone = links.agg(F.count_distinct("userId")).first()[0]
        for place in range(1, k + 1):
            adds = links.groupBy("resourceId").agg(F.count(F.lit(1)).alias("users"))
            best = adds.orderBy(F.col("users").desc(), "resourceId").first()
            if best is None:
                break
            reached += best.users
            plan.append((place, best.resourceId, best.users, reached, reached / everyone))
            covered = links.where(F.col("resourceId") == best.resourceId).select("userId")
            links = stored(links.join(covered, "userId", "left_anti"), f"links_{place}")
    return spark.createDataFrame(plan, PLAN_SCHEMA)


# --- the same results in SQL ---------------------------------------------------

LINKED_USER_ACCOUNTS_SQL = """
WITH RECURSIVE used AS (
  SELECT DISTINCT userId, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS address
  FROM app_users WHERE userId IS NOT NULL AND contains(email, '@')
),
reached AS (
  SELECT userId, userId AS other FROM app_users WHERE userId IS NOT NULL
  UNION
  SELECT r.userId, b.userId FROM reached r JOIN used a ON a.userId = r.other JOIN used b ON a.address = b.address
)
SELECT userId, min(other) AS personId, count(DISTINCT other) AS accounts FROM reached GROUP BY userId
"""

WEEKLY_USER_GROWTH_SQL = """
WITH active AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', eventProcessingTime) AS DATE) AS week
  FROM resource_events WHERE userId IS NOT NULL
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('week', eventProcessingTime)),
    max(date_trunc('week', eventProcessingTime)), INTERVAL 7 DAY)) AS DATE) AS week FROM resource_events
),
firsts AS (SELECT userId, min(week) AS first FROM active GROUP BY userId)
SELECT c.week,
  count(a.userId) AS active,
  count(*) FILTER (f.first = c.week) AS new_users,
  count(p.userId) AS retained,
  count(*) FILTER (f.first < c.week AND p.userId IS NULL) AS returned,
  (SELECT count(*) FROM active b WHERE b.week = c.week - 7
     AND NOT EXISTS (SELECT 1 FROM active n WHERE n.userId = b.userId AND n.week = c.week)) AS lost
FROM calendar c LEFT JOIN active a ON a.week = c.week LEFT JOIN firsts f ON f.userId = a.userId
LEFT JOIN active p ON p.userId = a.userId AND p.week = c.week - 7
GROUP BY c.week
"""
