"""Audits of topic archives: re-delivered messages, offset gaps, partition and key skew.

A Kafka partition can be far larger than one task should hold, and one key can carry a
large share of a topic.  So nothing here windows over a whole topic partition or a whole
key: per-position work is hash-aggregated (map-side combined), and ordered scans over
offsets run inside fixed-size offset ranges, with the range edges stitched together from
a small per-range summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.sources.topics import POSITION, distinct_messages

# Offsets per ordered-scan range; bounds the rows one window partition holds.
OFFSET_RANGE = 1 << 20


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Positions held more than once, with ``n_copies``."""
    return (messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def offset_gaps(messages: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Missing offset ranges [gap_from, gap_until) between consecutive offsets of a partition."""
    pos = (messages.select("topic", "partition", "offset").distinct()
           .withColumn("range", F.floor(F.col("offset") / range_size)))
    inner_w = Window.partitionBy("topic", "partition", "range").orderBy("offset")
    inner = (pos.withColumn("next", F.lead("offset").over(inner_w))
             .where(F.col("next") > F.col("offset") + 1)
             .select("topic", "partition", (F.col("offset") + 1).alias("gap_from"),
                     F.col("next").alias("gap_until")))
    ranges = pos.groupBy("topic", "partition", "range").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    edge_w = Window.partitionBy("topic", "partition").orderBy("range")
    edges = (ranges.withColumn("next_lo", F.lead("lo").over(edge_w))
             .where(F.col("next_lo") > F.col("hi") + 1)
             .select("topic", "partition", (F.col("hi") + 1).alias("gap_from"),
                     F.col("next_lo").alias("gap_until")))
    return (inner.unionByName(edges)
            .withColumn("n_missing", F.col("gap_until") - F.col("gap_from")))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, share of the topic, distinct keys, hottest key."""
    per_key = (distinct_messages(messages, "key")
               .groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n")))
    keyed = F.col("key").isNotNull()
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_messages"),
        F.count("key").alias("n_keys"),
        F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg_n"), F.col("key")))).alias("top"))
    topic_w = Window.partitionBy("topic")
    return per_part.select(
        "topic", "partition", "n_messages",
        (F.col("n_messages") / F.sum("n_messages").over(topic_w)).alias("share"),
        "n_keys",
        F.col("top.key").cast("string").alias("top_key"),
        (-F.col("top.neg_n") / F.col("n_messages")).alias("top_key_share"))


def hot_keys(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` keys with the most messages per topic, ties to the smaller key bytes.

    ``share`` is over all of the topic's messages, null keys included.  The rank filter
    lets Spark cut each task's candidates to ``top_n`` before the shuffle.
    """
    per_key = (distinct_messages(messages, "key")
               .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_messages")))
    totals = per_key.groupBy("topic").agg(F.sum("n_messages").alias("total"))
    rank_w = Window.partitionBy("topic").orderBy(F.col("n_messages").desc(), F.col("key").asc())
    top = (per_key.where(F.col("key").isNotNull())
           .withColumn("rank", F.row_number().over(rank_w))
           .where(F.col("rank") <= top_n))
    return (top.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"),
                    F.col("key").cast("string").alias("key_text"), "n_messages",
                    (F.col("n_messages") / F.col("total")).alias("share")))


def compacted_view(messages: DataFrame) -> DataFrame:
    """What log compaction keeps: the last message per (topic, partition, key), tombstones too."""
    last = (messages.where(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key")
            .agg(F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("m")))
    return last.select("topic", "partition", "key", "m.offset", "m.value", "m.timestamp")
