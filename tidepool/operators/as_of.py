"""Facts as they stood at each row's moment: the last outside source of a visit, a past profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_hour, utc_week
from tidepool.operators.hit_log import cents, event_type
from tidepool.session import written

SITE_HOST = "www.shop.example.org"


def greatest_so_far(rows: DataFrame, key: str, order: tuple[str, ...], value: str, name: str) -> DataFrame:
    """The rows marked ``_wanted``, with ``name``: the greatest ``value`` of their ``key`` up to them by ``order``.

    ``order`` starts with a timestamp; rows that are equal in it see each other.  Null values
    don't count, and null keys are a key of their own.  The maximum runs within single hours
    and is carried over by one row per key and hour, so a busy key is spread over many tasks.
    The input is written once, since both steps read it.
    """
    rows = written(rows.withColumn("_hour", utc_hour(order[0])))
    within = Window.partitionBy(key, "_hour").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(F.col(key).alias("_key"), F.col("_hour").alias("_at"))
             .agg(F.max(value).alias("_top")).select("_key", "_at", F.max("_top").over(earlier).alias("_before")))
    return (rows.withColumn("_now", F.max(value).over(within)).where("_wanted")
            .join(hours, F.col(key).eqNullSafe(F.col("_key")) & F.col("_hour").eqNullSafe(F.col("_at")), "left")
            .withColumn(name, F.greatest("_now", "_before"))
            .drop("_key", "_at", "_before", "_now", "_hour", "_wanted"))


def outside_host(url: Column, site: str = SITE_HOST) -> Column:
    """The lower-cased host of a url; null if there is none or it is the site's own."""
    host = F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    return F.when((host != "") & (host != site), host)


def goal_totals(goals: DataFrame, *keys: str) -> DataFrame:
    """Goals, distinct visitors and revenue in cents per group; goals hold ``visitor_id`` and ``cents``."""
    return goals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_goals"), F.count_distinct("visitor_id").alias("n_visitors"),
                                    F.coalesce(F.sum("cents"), F.lit(0)).cast("bigint").alias("revenue_cents"))


def goal_sources(hits: DataFrame, site: str = SITE_HOST) -> DataFrame:
    """Goals per outside site that last brought the visitor before, or with, the goal.

    Only goals and hits from outside are kept, so most of the hit table never moves.
    """
    source, goal = outside_host(F.col("referrer_url"), site), event_type(F.col("event_type__label")) == "goal"
    rows = (hits.select("hit_id", "visitor_id", "server_time", goal.alias("_wanted"), source.alias("source"),
                        F.when(goal, cents(F.col("revenue"))).alias("cents"))
            .where(F.col("_wanted") | F.col("source").isNotNull()).distinct()
            .withColumn("brought", F.when(F.col("source").isNotNull(), F.struct("server_time", "hit_id", "source"))))
    credited = greatest_so_far(rows, "visitor_id", ("server_time", "hit_id"), "brought", "last")
    return goal_totals(credited.select("visitor_id", "cents", F.col("last.source").alias("source")), "source")


def goal_segments(hits: DataFrame, changes: DataFrame) -> DataFrame:
    """Weekly goals per segment that the visitor's profile had at the goal's time.

    ``hits`` hold each hit once.  A profile change counts from its message time on; of those
    that count, the one with the greatest offset is the profile.
    """
    goals = hits.where(F.col("event_type") == "goal").select(
        "visitor_id", F.col("server_time").alias("at"), cents(F.col("revenue")).alias("cents"), F.lit(True).alias("_wanted"))
    states = changes.where(F.col("visitor_key").isNotNull()).select(
        F.col("visitor_key").alias("visitor_id"), F.col("msg_time").alias("at"), F.lit(False).alias("_wanted"),
        F.struct("offset", "partition", F.when(~F.col("is_delete"), F.col("segment")).alias("segment")).alias("state"))
    known = greatest_so_far(goals.unionByName(states, allowMissingColumns=True), "visitor_id", ("at",), "state", "profile")
    return goal_totals(known.select("visitor_id", "cents", utc_week("at").alias("week"), F.col("profile.segment").alias("segment")),
                       "week", "segment")
