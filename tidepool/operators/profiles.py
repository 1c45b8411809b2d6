"""Visitor profile state from the profile change topic: sync, history, point-in-time.

The change log holds decoded records and tombstones (``is_delete``).  Per key, the
newest message by (offset, partition) decides the state.  "Newest" is a ``max_by``
aggregate, combined map-side, so a key with a huge share of the changes costs no single
task more than its share of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage

PROFILE_FIELDS = ("visitor_id", "updated_at", "country", "language", "segment", "opt_out",
                  "email_sha256", "lifetime_value", "scores")

# Offsets per ordered-scan range when versions are numbered per key.
OFFSET_RANGE = 1 << 20


def newest_per_key(changes: DataFrame, key: str = "visitor_key") -> DataFrame:
    """The newest change per key by (offset, partition), tombstones included."""
    payload = [c for c in changes.columns if c != key]
    newest = (changes.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*payload), F.struct("offset", "partition")).alias("m")))
    return newest.select(key, "m.*")


def sync_state(changes: DataFrame) -> DataFrame:
    """The table a full sync keeps: one row per key whose newest change is not a delete."""
    newest = newest_per_key(changes)
    return (newest.where(~F.col("is_delete"))
            .select("visitor_key", *PROFILE_FIELDS,
                    F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset")))


def latest_export(records: DataFrame, before) -> DataFrame:
    """Per visitor, the record of the latest export file before a moment, to start a sync from.

    Records of one file are told apart by their values, so repeats don't matter.
    """
    fields = ("lifetime_value", "country", "segment", "opt_out")
    latest = F.max(F.struct("snapshot_at", "file_path", *fields)).alias("r")
    return (records.where(F.col("snapshot_at") < F.lit(before)).groupBy(F.col("visitor_id").alias("visitor_key")).agg(latest)
            .select("visitor_key", F.col("visitor_key").alias("visitor_id"), *[f"r.{f}" for f in fields]))


def state_as_of(changes: DataFrame, as_of) -> DataFrame:
    """The synced table as it stood at ``as_of``: changes with message time at or before it."""
    return sync_state(changes.where(F.col("msg_time") <= F.lit(as_of)))


def index_changes(changes: DataFrame, fields: tuple[str, ...] = ("country", "segment", "opt_out", "lifetime_value")) -> DataFrame:
    """What a search index of profiles must insert, update or delete at each weekly export.

    Exports run on Mondays at 00:00 UTC and carry the messages up to then.  Profiles whose
    ``fields`` are as they were at the export before are left out; deletes have null fields.
    """
    sent = F.unix_micros("msg_time")
    week, monday = 7 * 86_400_000_000, 4 * 86_400_000_000  # the first Monday after the epoch
    state = F.struct("offset", "partition", (~F.col("is_delete")).alias("live"), F.struct(*fields).alias("document"))
    weekly = (changes.where(F.col("visitor_key").isNotNull())
              .groupBy(F.timestamp_micros(sent + F.pmod(monday - sent, F.lit(week))).alias("exported_at"), "visitor_key")
              .agg(F.max(state).alias("state")))
    exports = Window.partitionBy("visitor_key").orderBy("exported_at")
    known = (weekly.withColumn("now", F.max("state").over(exports.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("before", F.lag("now").over(exports)))
    live, was = F.col("now.live"), F.coalesce("before.live", F.lit(False))
    action = (F.when(live & ~was, "insert").when(~live & was, "delete")
              .when(live & ~F.col("now.document").eqNullSafe(F.col("before.document")), "update"))
    return (known.withColumn("action", action).where(F.col("action").isNotNull())
            .select("exported_at", "visitor_key", "action", *[F.when(live, F.col(f"now.document.{f}")).alias(f) for f in fields]))


def history_scd2(changes: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Every version of every profile with its successor, numbered per key.

    Versions are ordered by (offset, partition) inside fixed offset ranges per key; a
    summary per (key, range) carries version counts and the next change across ranges.
    The input is materialised first (eagerly), since both branches read it.
    """
    changes = cut_lineage(changes.select("visitor_key", "partition", "offset", "is_delete",
                                         "updated_at", "country", "segment", "lifetime_value"))
    rows = (changes.where(F.col("visitor_key").isNotNull())
            .withColumn("_r", F.floor(F.col("offset") / range_size)))
    order = [F.col("offset"), F.col("partition")]
    in_w = Window.partitionBy("visitor_key", "_r").orderBy(*order)
    good = (~F.col("is_delete")).cast("int")
    rows = (rows.withColumn("_next", F.lead(F.struct("offset", "is_delete")).over(in_w))
            .withColumn("_good_upto", F.sum(good).over(in_w.rowsBetween(Window.unboundedPreceding, 0))))
    summary = rows.groupBy("visitor_key", "_r").agg(
        F.sum(good).alias("n_good"),
        F.min(F.struct("offset", "partition", "is_delete")).alias("first"))
    kw = Window.partitionBy("visitor_key").orderBy("_r")
    summary = summary.select(
        "visitor_key", "_r",
        F.coalesce(F.sum("n_good").over(kw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("good_before"),
        F.lead("first").over(kw).alias("next_range_first"))
    out = rows.where(~F.col("is_delete")).join(summary, ["visitor_key", "_r"])
    next_offset = F.coalesce(F.col("_next.offset"), F.col("next_range_first.offset"))
    next_delete = F.coalesce(F.col("_next.is_delete"), F.col("next_range_first.is_delete"))
    return out.select(
        "visitor_key",
        (F.col("good_before") + F.col("_good_upto")).cast("int").alias("version"),
        F.col("offset").alias("src_offset"),
        next_offset.alias("next_offset"),
        F.coalesce(next_delete, F.lit(False)).alias("ended_by_delete"),
        next_offset.isNull().alias("is_current"),
        "updated_at", "country", "segment", "lifetime_value")


def hits_with_profile(hits: DataFrame, state: DataFrame) -> DataFrame:
    """Each hit with its visitor's live profile (null columns when there is none).

    A left join on the exact visitor id: never drops or repeats a hit, since the state
    has one row per key.  Spark broadcasts the state only when its measured size is under
    the session's broadcast threshold, and splits a hot visitor's hits across tasks with
    adaptive skew-join handling otherwise.
    """
    profile = state.select(F.col("visitor_key").alias("visitor_id"), "country", "segment",
                           "lifetime_value")
    return (hits.select("topic", "partition", "offset", "hit_id", "visitor_id")
            .join(profile, "visitor_id", "left")
            .select("topic", "partition", "offset", "hit_id", "visitor_id",
                    "country", "segment", "lifetime_value"))


# Segment names a profile file may carry, exactly as written (case matters).
SEGMENTS = ("new", "returning", "loyal", "churned")


def profile_file_validation(rows: DataFrame) -> DataFrame:
    """Per dropped profile file: rows, repeated rows, visitors and missing or invalid values."""
    cols = [c for c in rows.columns]
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_row.groupBy("file_path").agg(F.sum(F.col("_n") - 1).alias("n_repeats"))
    seg = F.col("segment")
    checks = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count(F.when(seg.isNull(), 1)).alias("n_null_segment"),
        F.count(F.when(seg.isNotNull() & ~seg.isin(*SEGMENTS), 1)).alias("n_bad_segment"),
        F.count(F.when(F.col("country").isNull(), 1)).alias("n_null_country"),
        F.count(F.when(F.col("lifetime_value").isNull() | (F.col("lifetime_value") < 0), 1))
        .alias("n_bad_value"))
    return (checks.join(repeats, "file_path")
            .select("file_path", "n_rows", F.col("n_repeats").cast("bigint").alias("n_repeats"),
                    "n_visitors", "n_null_segment", "n_bad_segment", "n_null_country",
                    "n_bad_value"))
