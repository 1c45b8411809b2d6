"""Reports over the analytics hit table (one row per tracked hit, copies possible).

All of these are aggregations that Spark combines map-side before the shuffle, so a hot
visitor or page adds work to many tasks, not to one.  Rows that repeat a hit_id are exact
copies; reports that count hits de-duplicate on hit_id first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_date, utc_week
from tidepool.operators.messages import seconds_between

# The seven fields a search index keeps per hit, in document order.
INDEX_FIELDS = ("session_entry_title", "session_second_title", "is_bounce", "is_exit",
                "is_entry", "event_type__label", "event_url")


def unique_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """One row per hit_id, keeping ``columns`` (all columns when none are given).

    Rows that share a hit_id are exact copies, so ``distinct`` over the projected columns
    keeps one of each as a map-side combined hash aggregate.
    """
    if columns:
        hits = hits.select(*dict.fromkeys(("hit_id",) + columns))
    return hits.distinct()


def duplicate_hits(hits: DataFrame) -> DataFrame:
    """Hits stored more than once, with their copy count."""
    return (hits.groupBy("hit_id")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.any_value("visitor_id").alias("visitor_id"),
                 F.any_value("ingested_at").alias("ingested_at"))
            .where(F.col("n_copies") > 1))


def event_type(label: Column) -> Column:
    """Event type from a tracker label: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def cents(amount: Column) -> Column:
    """Amount times 100, rounded half away from zero to a whole number."""
    return F.round(amount * 100).cast("bigint")


def hits_by_type_day(hits: DataFrame) -> DataFrame:
    rows = unique_hits(hits, "visitor_id", "server_time", "event_type__label", "revenue")
    return (rows.groupBy(utc_date("server_time").alias("day"),
                         event_type(F.col("event_type__label")).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n_hits"),
                 F.count_distinct("visitor_id").alias("n_visitors"),
                 F.coalesce(F.sum(cents(F.col("revenue"))), F.lit(0)).cast("bigint")
                 .alias("revenue_cents")))


def daily_visitors(hits: DataFrame) -> DataFrame:
    rows = unique_hits(hits, "visitor_id", "user_id", "server_time")
    return (rows.groupBy(utc_date("server_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hits"),
                 F.count_distinct("visitor_id").alias("n_visitors"),
                 F.count_distinct("user_id").alias("n_accounts")))


def approx_daily_visitors(hits: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day; copies do not change a sketch."""
    return (hits.groupBy(utc_date("server_time").alias("day"))
            .agg(F.approx_count_distinct("visitor_id", relative_sd).cast("double")
                 .alias("approx_visitors")))


def bounce_rate_by_entry_title(hits: DataFrame) -> DataFrame:
    rows = unique_hits(hits.where(F.col("is_entry")), "session_entry_title", "is_bounce")
    return (rows.groupBy("session_entry_title")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.count(F.when(F.col("is_bounce"), 1)).alias("n_bounces"))
            .withColumn("bounce_rate", F.col("n_bounces") / F.col("n_sessions")))


def entry_second_transitions(hits: DataFrame) -> DataFrame:
    rows = unique_hits(hits.where(F.col("is_entry") & ~F.col("is_bounce")),
                       "session_entry_title", "session_second_title")
    pairs = (rows.groupBy("session_entry_title", "session_second_title")
             .agg(F.count(F.lit(1)).alias("n_sessions")))
    per_entry = Window.partitionBy("session_entry_title")
    return pairs.withColumn("share", F.col("n_sessions") / F.sum("n_sessions").over(per_entry))


def top_exit_pages(hits: DataFrame, top_n: int = 10) -> DataFrame:
    """Per day, the ``top_n`` exit URLs by exit hits, ties by URL in byte order."""
    rows = unique_hits(hits.where(F.col("is_exit")), "server_time", "event_url")
    counts = (rows.groupBy(utc_date("server_time").alias("day"), "event_url")
              .agg(F.count(F.lit(1)).alias("n_exits")))
    w = Window.partitionBy("day").orderBy(F.col("n_exits").desc(), F.col("event_url").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top_n)
            .select("day", "rank", "event_url", "n_exits"))


def revenue_by_country_device(hits: DataFrame) -> DataFrame:
    rows = unique_hits(hits.where(F.col("revenue").isNotNull()), "country", "device", "revenue")
    return (rows.groupBy("country", "device")
            .agg(F.count(F.lit(1)).alias("n_paid"),
                 F.sum(cents(F.col("revenue"))).alias("revenue_cents"),
                 F.avg("revenue").alias("avg_revenue")))


def arrival_lateness_by_day(hits: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    rows = unique_hits(hits, "server_time", "ingested_at")
    delay = seconds_between(F.col("ingested_at"), F.col("server_time"))
    after_day = utc_date("ingested_at") > utc_date("server_time")
    return (rows.groupBy(utc_date("server_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hits"),
                 F.count(F.when(delay > late_after_s, 1)).alias("n_late"),
                 F.count(F.when(after_day, 1)).alias("n_after_day"),
                 F.max(delay).alias("max_delay_s")))


def index_projection(hits: DataFrame, fields: tuple[str, ...] = INDEX_FIELDS) -> DataFrame:
    """The search-index fields of every row, copies included."""
    return hits.select(*fields)


def documents(rows: DataFrame, fields: tuple[str, ...] | None = None) -> Column:
    """JSON object of the given fields (all when None), nulls written as JSON null.

    Timestamps are written in UTC as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``.
    """
    names = list(fields) if fields else rows.columns
    return F.to_json(F.struct(*names), {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        "timeZone": "UTC",
    })


def row_to_json(hits: DataFrame) -> DataFrame:
    """Every row as one JSON document holding all its columns, copies included."""
    return hits.select("hit_id", documents(hits).alias("document"))


def approx_top_pages(hits: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most visited URLs with their hit counts.

    Counts come from a map-side combined aggregation, so they are exact (zero error, well
    inside any approximation bound) and the top-n step only sees one row per URL.
    """
    counts = (unique_hits(hits, "event_url").groupBy("event_url")
              .agg(F.count(F.lit(1)).alias("approx_hits")))
    return counts.orderBy(F.col("approx_hits").desc(), F.col("event_url").asc()).limit(top_n)


def internal_moves(hits: DataFrame, site_prefix: str) -> DataFrame:
    """Page-to-page moves inside the site: hits whose referrer is a page of the site."""
    rows = unique_hits(hits, "referrer_url", "event_url")
    return (rows.where(F.col("referrer_url").startswith(site_prefix))
            .groupBy("referrer_url", "event_url")
            .agg(F.count(F.lit(1)).alias("n_moves")))


def funnel_conversion(hits: DataFrame, steps: tuple[str, str, str] = ("pageview", "search", "goal")
                      ) -> DataFrame:
    """Daily three-step funnel per visitor, each step after the previous one in (time, hit_id).

    Each step is a per-(visitor, day) minimum of a sortable key, found by a join of the
    per-visitor result of the previous step with the next step's hits.  The per-visitor
    sides are one row per key, so a hot visitor's hits are split across tasks by the
    adaptive skew-join handling rather than gathered into one.
    """
    rows = unique_hits(hits, "visitor_id", "server_time", "event_type__label")
    rows = rows.select("visitor_id", utc_date("server_time").alias("day"),
                       F.struct("server_time", "hit_id").alias("k"),
                       event_type(F.col("event_type__label")).alias("t"))
    keys = ["visitor_id", "day"]
    visitors = rows.groupBy("day").agg(F.count_distinct("visitor_id").alias("n_visitors"))
    s1 = (rows.where(F.col("t") == steps[0]).groupBy(*keys).agg(F.min("k").alias("k1")))
    s2 = (rows.where(F.col("t") == steps[1]).join(s1, keys)
          .where(F.col("k") > F.col("k1")).groupBy(*keys).agg(F.min("k").alias("k2")))
    s3 = (rows.where(F.col("t") == steps[2]).join(s2, keys)
          .where(F.col("k") > F.col("k2")).select(*keys).distinct())
    n1 = s1.groupBy("day").agg(F.count(F.lit(1)).alias("n_step1"))
    n2 = s2.groupBy("day").agg(F.count(F.lit(1)).alias("n_step2"))
    n3 = s3.groupBy("day").agg(F.count(F.lit(1)).alias("n_step3"))
    out = (visitors.join(n1, "day", "left").join(n2, "day", "left").join(n3, "day", "left")
           .fillna(0, ["n_step1", "n_step2", "n_step3"]))
    return out.withColumn("conversion", F.when(F.col("n_step1") > 0,
                                               F.col("n_step3") / F.col("n_step1")))


def returning_visitor_share(hits: DataFrame) -> DataFrame:
    """Per day: visitors, and those with a hit on an earlier day."""
    days = (hits.select("visitor_id", utc_date("server_time").alias("day"))
            .distinct())
    first = days.groupBy("visitor_id").agg(F.min("day").alias("first_day"))
    return (days.join(first, "visitor_id")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_visitors"),
                 F.count(F.when(F.col("first_day") < F.col("day"), 1)).alias("n_returning"))
            .withColumn("share", F.col("n_returning") / F.col("n_visitors")))


def weekly_retention_cohorts(hits: DataFrame) -> DataFrame:
    """Cohorts by first visit week (Monday, UTC) and the share active in each later week."""
    weeks = (hits.select("visitor_id", utc_week("server_time").alias("week"))
             .distinct())
    first = weeks.groupBy("visitor_id").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(first, "visitor_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    sizes = active.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("n_active").alias("cohort_size"))
    last_week = weeks.agg(F.max("week")).first()[0]
    if last_week is None:
        return active.select("cohort_week", "week_offset", "n_active",
                             F.lit(None).cast("double").alias("retention"))
    span = (F.datediff(F.lit(last_week), F.col("cohort_week")) / 7).cast("int")
    grid = sizes.select("cohort_week", "cohort_size",
                        F.explode(F.sequence(F.lit(0), span)).alias("week_offset"))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", "week_offset",
                    F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
                    (F.coalesce("n_active", F.lit(0)) / F.col("cohort_size")).alias("retention")))
