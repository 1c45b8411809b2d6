"""Sessionization: visits as runs of a visitor's hits with gaps of at most 30 minutes.

A window over all of a visitor's hits would put a hot visitor in one task.  Instead the
hits are cut into fixed event-time buckets per visitor; each (visitor, bucket) is ordered
on its own, and a small per-bucket summary (first and last time, hit count, where the
last session inside it started) carries the session across bucket edges with a window
over buckets, whose rows per visitor are bounded by the number of buckets, not of hits.
Session attributes are then aggregated per (visitor, session_start), map-side combined,
and joined back one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_date
from tidepool.session import cut_lineage

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 15 * 60


def assign_sessions(hits: DataFrame, visitor: str = "visitor_id", time: str = "server_time",
                    tie: str = "hit_id", gap_seconds: int = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start`` (time of the session's first hit) and ``hit_seq`` (from 1).

    A hit starts a session when it is the visitor's first or comes more than
    ``gap_seconds`` after the previous hit in (time, tie) order.  The input is read by
    several branches of the plan, so it is first materialised in the shared checkpoint
    folder (an eager step): costly input work, such as decoding, then runs once.
    """
    hits = cut_lineage(hits)
    gap = gap_seconds * 1_000_000
    t = F.unix_micros(time)
    rows = hits.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / (bucket_seconds * 1_000_000)))
    order = [F.col("_t"), F.col(tie)]
    in_w = Window.partitionBy(visitor, "_b").orderBy(*order)
    upto = in_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_prev", F.lag("_t").over(in_w))
            .withColumn("_rn", F.row_number().over(in_w))
            .withColumn("_inner_start", F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap)))
    rows = (rows.withColumn("_last_start_rn", F.max(F.when(F.col("_inner_start"), F.col("_rn"))).over(upto))
            .withColumn("_last_start_t", F.max(F.when(F.col("_inner_start"), F.col("_t"))).over(upto)))

    summary = rows.groupBy(visitor, "_b").agg(
        F.min("_t").alias("first_t"), F.max("_t").alias("last_t"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("_inner_start"), F.col("_rn"))).alias("tail_rn"),
        F.max(F.when(F.col("_inner_start"), F.col("_t"))).alias("tail_t"))
    vw = Window.partitionBy(visitor).orderBy("_b")
    before = vw.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("prev_last", F.lag("last_t").over(vw))
               .withColumn("first_starts", F.col("prev_last").isNull()
                           | (F.col("first_t") - F.col("prev_last") > gap))
               .withColumn("cum_n", F.sum("n").over(vw.rowsBetween(Window.unboundedPreceding, 0))))
    # Where the session running at the end of each bucket started, and its hits so far.
    has_start = F.col("first_starts") | F.col("tail_rn").isNotNull()
    end_start_t = F.coalesce(F.col("tail_t"), F.col("first_t"))
    end_len = F.col("n") - F.coalesce(F.col("tail_rn"), F.lit(1)) + 1
    summary = summary.withColumn(
        "mark", F.when(has_start, F.struct(F.col("cum_n").alias("cum_n"),
                                           end_len.alias("len"), end_start_t.alias("start_t"))))
    summary = summary.withColumn("carry", F.last("mark", ignorenulls=True).over(before))
    carry_len = F.col("carry.len") + (F.col("cum_n") - F.col("n") - F.col("carry.cum_n"))
    summary = summary.select(
        visitor, "_b", "first_starts", "first_t",
        F.when(F.col("first_starts"), F.lit(0)).otherwise(carry_len).alias("carry_len"),
        F.when(F.col("first_starts"), F.col("first_t")).otherwise(F.col("carry.start_t")).alias("carry_t"))

    rows = rows.join(summary, [visitor, "_b"])
    in_tail = F.col("_last_start_rn").isNotNull()
    session_t = F.when(in_tail, F.col("_last_start_t")).otherwise(F.col("carry_t"))
    seq = F.when(in_tail, F.col("_rn") - F.col("_last_start_rn") + 1).otherwise(F.col("carry_len") + F.col("_rn"))
    return (rows.withColumn("session_start", F.timestamp_micros(session_t))
            .withColumn("hit_seq", seq.cast("int"))
            .drop("_t", "_b", "_prev", "_rn", "_inner_start", "_last_start_rn", "_last_start_t",
                  "first_starts", "first_t", "carry_len", "carry_t"))


def session_fields(hits: DataFrame, title: str = "page_title", visitor: str = "visitor_id",
                   **kw) -> DataFrame:
    """Per hit: session_start, hit_seq and the session flags a search index carries."""
    seq = assign_sessions(hits, visitor=visitor, **kw)
    per = (seq.groupBy(visitor, "session_start")
           .agg(F.max("hit_seq").alias("n_hits"),
                F.max(F.when(F.col("hit_seq") == 1, F.col(title))).alias("session_entry_title"),
                F.max(F.when(F.col("hit_seq") == 2, F.col(title))).alias("session_second_title")))
    return (seq.join(per, [visitor, "session_start"])
            .select("hit_id", visitor, "session_start", "hit_seq",
                    (F.col("hit_seq") == 1).alias("is_entry"),
                    (F.col("hit_seq") == F.col("n_hits")).alias("is_exit"),
                    (F.col("n_hits") == 1).alias("is_bounce"),
                    "session_entry_title", "session_second_title"))


def session_summary(hits: DataFrame, visitor: str = "visitor_id", **kw) -> DataFrame:
    """One row per visit: bounds, hit count, duration, entry and exit URL, revenue."""
    seq = assign_sessions(hits, visitor=visitor, **kw)
    order = F.struct("server_time", "hit_id")
    return (seq.groupBy(visitor, "session_start")
            .agg(F.max("server_time").alias("session_end"),
                 F.count(F.lit(1)).alias("n_hits"),
                 F.min_by("page_url", order).alias("entry_url"),
                 F.max_by("page_url", order).alias("exit_url"),
                 F.sum("revenue").alias("revenue"))
            .select(visitor, "session_start", "session_end", "n_hits",
                    ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000.0)
                    .alias("duration_s"), "entry_url", "exit_url", "revenue"))


# Session fields a hit row stores, compared with the rebuilt ones.
STORED_FIELDS = ("is_entry", "is_exit", "is_bounce", "session_entry_title", "session_second_title")


def session_field_audit(hits: DataFrame, **kw) -> DataFrame:
    """Per day, how often the session fields stored with each hit disagree with rebuilt visits.

    ``hits`` is a hit table with one row per hit (visitor_id, server_time, hit_id,
    page_title and the stored fields).  Visits are rebuilt with :func:`session_fields`;
    fields are compared null-safely, so a stored null matches only a rebuilt null.
    """
    rebuilt = session_fields(hits.select("hit_id", "visitor_id", "server_time", "page_title"), **kw)
    stored = hits.select("hit_id", "server_time", *[F.col(c).alias(f"stored_{c}") for c in STORED_FIELDS])
    both = stored.join(rebuilt.select("hit_id", *STORED_FIELDS), "hit_id")
    diffs = [F.count(F.when(~F.col(f"stored_{c}").eqNullSafe(F.col(c)), 1)).alias(f"{c}_mismatch")
             for c in STORED_FIELDS]
    return (both.groupBy(utc_date("server_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_hits"), *diffs))
