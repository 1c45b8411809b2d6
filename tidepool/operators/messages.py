"""Decoded views of the hit, profile and tracker topics, and their dead letters.

Every view starts from one row per message position and keeps the position, so any row
can be traced back to the message that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import json_text
from tidepool.functions.utc import utc_date
from tidepool.operators import decode
from tidepool.session import cut_lineage
from tidepool.sources.topics import ENVELOPE, POSITION, distinct_messages

HIT_SUBJECT = "web-hits-value"
PROFILE_SUBJECT = "visitor-profiles-value"
NO_KEY = "no_key"


def decode_topic(messages: DataFrame, registry: DataFrame, subject: str,
                 *columns: str, keep_value: bool = False) -> DataFrame:
    """Framed Avro messages of one subject, one row per position, with schema_id and error.

    ``columns`` are envelope columns to keep beside the position (value is decoded).
    """
    schemas = decode.subject_schemas(registry, subject)
    rows = distinct_messages(messages, *columns, "value")
    return decode.decode_framed(rows, schemas, keep_value=keep_value)


def is_tombstone():
    """In decoded messages: a null value (no schema id was read and no error was found)."""
    return F.col("schema_id").isNull() & F.col("error").isNull()


def good_rows(decoded: DataFrame) -> DataFrame:
    """Messages that decoded into a record."""
    return decoded.where(F.col("schema_id").isNotNull() & F.col("error").isNull())


def decoded_hits(messages: DataFrame, registry: DataFrame, *columns: str) -> DataFrame:
    """Decodable hit messages, one row per position, with the reader schema's fields."""
    return good_rows(decode_topic(messages, registry, HIT_SUBJECT, *columns)).drop("error")


def profile_changes(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Profile change log: decoded records and tombstones (``is_delete``), one per position.

    Values that are not readable give no row here; they are dead letters.
    """
    decoded = decode_topic(messages, registry, PROFILE_SUBJECT, "key", "timestamp")
    is_delete = is_tombstone()
    kept = decoded.where(is_delete | (F.col("schema_id").isNotNull() & F.col("error").isNull()))
    record = [c for c in kept.columns
              if c not in ("key", "timestamp", "schema_id", "error", *POSITION)]
    return kept.select(
        F.col("key").cast("string").alias("visitor_key"), *POSITION,
        F.col("timestamp").alias("msg_time"), is_delete.alias("is_delete"),
        *[F.col(c) for c in record])


def first_delivery(hits: DataFrame) -> DataFrame:
    """One row per hit_id: the delivery with the smallest (timestamp, partition, offset).

    Adds ``n_deliveries``, the number of distinct positions carrying the hit.
    """
    order = F.struct("timestamp", "partition", "offset")
    payload = [c for c in hits.columns if c != "hit_id"]
    agg = hits.groupBy("hit_id").agg(
        F.min_by(F.struct(*payload), order).alias("d"),
        F.count(F.lit(1)).alias("n_deliveries"))
    return agg.select("hit_id", "d.*", "n_deliveries")


def dead_letters(hit_messages: DataFrame, profile_messages: DataFrame,
                 track_messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Unreadable messages of the hit, profile and tracker topics, envelope unchanged, with a reason.

    Avro topics are checked against the subject ``<topic>-value``.  A profile message with
    no key and a good or null value is ``no_key``.  Tracker values must be JSON objects.
    Null values are never dead letters.
    """
    envelope = ENVELOPE.names
    letters = []
    raw = [F.col(decode.RAW_VALUE).alias(c) if c == "value" else F.col(c) for c in envelope]
    for topic_messages, subject_of in ((hit_messages, None), (profile_messages, PROFILE_SUBJECT)):
        subjects = [r.topic for r in topic_messages.select("topic").distinct().collect()]
        for topic in subjects:
            rows = distinct_messages(topic_messages.where(F.col("topic") == topic), *envelope)
            schemas = decode.subject_schemas(registry, f"{topic}-value")
            if subject_of != PROFILE_SUBJECT:
                out = decode.decode_framed(rows, schemas, keep_value="errors")
                letters.append(out.where(F.col("error").isNotNull()).select(*raw, "error"))
                continue
            # Keyed messages need their bytes only when unreadable; keyless ones are all
            # dead letters (no_key unless unreadable), so they keep their bytes.
            keyed = decode.decode_framed(rows.where(F.col("key").isNotNull()), schemas,
                                         keep_value="errors")
            keyless = decode.decode_framed(rows.where(F.col("key").isNull()), schemas, keep_value=True)
            letters.append(keyed.where(F.col("error").isNotNull()).select(*raw, "error"))
            letters.append(keyless.select(*raw, F.coalesce("error", F.lit(NO_KEY)).alias("error")))
    track = json_text.with_repeated_keys(distinct_messages(track_messages, *envelope))
    parsed = json_text.parse(F.col("value").cast("string"))
    letters.append(track.where(F.col("value").isNotNull())
                   .select(*envelope, json_text.object_error(parsed).alias("error"))
                   .where(F.col("error").isNotNull()))
    out = letters[0]
    for more in letters[1:]:
        out = out.unionByName(more)
    return out


def dead_letter_counts(letters: DataFrame, *topic_messages: DataFrame) -> DataFrame:
    """Dead letters per (topic, error), with their share of all the topic's messages."""
    totals = None
    for m in topic_messages:
        t = m.select(*POSITION).distinct().groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
        totals = t if totals is None else totals.unionByName(t)
    counts = letters.groupBy("topic", "error").agg(F.count(F.lit(1)).alias("n_messages"))
    return (counts.join(totals, "topic")
            .select("topic", "error", "n_messages",
                    (F.col("n_messages") / F.col("total")).alias("share")))


def schema_version_mix(hits: DataFrame) -> DataFrame:
    """Decodable hit messages per (message day, schema_id), with the share of the day."""
    per = (hits.groupBy(utc_date("timestamp").alias("day"), "schema_id")
           .agg(F.count(F.lit(1)).alias("n_messages")))
    day_w = Window.partitionBy("day")
    return per.withColumn("share", F.col("n_messages") / F.sum("n_messages").over(day_w))


def seconds_between(later, earlier):
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def ingest_delay_stats(hits: DataFrame) -> DataFrame:
    """Per event day: messages, mean and worst delay from event time to message time, late count."""
    delay = seconds_between(F.col("timestamp"), F.col("server_time"))
    return (hits.withColumn("delay_s", delay)
            .groupBy(utc_date("server_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.avg("delay_s").alias("avg_delay_s"),
                 F.max("delay_s").alias("max_delay_s"),
                 F.count(F.when(F.col("delay_s") > 3600, 1)).alias("n_late")))


def delay_quantiles(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (topic, partition): exact count and approximate p50, p95, p99 of the ingest delay.

    ``percentile_approx`` keeps a bounded summary per group, merged map-side, with rank
    error about 1/accuracy of the group's size.
    """
    delay = seconds_between(F.col("timestamp"), F.col("server_time"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (hits.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
            .select("topic", "partition", "n_messages",
                    F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s")))


def event_time_disorder(hits: DataFrame, range_size: int = 1 << 20,
                        threshold_s: float = 600.0) -> DataFrame:
    """Per partition: how far hits run behind the latest event time seen earlier in offset order.

    The running maximum is computed inside fixed offset ranges and carried across ranges
    through a small per-range summary, so no task holds a whole topic partition.  The
    input is materialised first (eagerly), since both branches read it.
    """
    t = F.unix_micros("server_time")
    hits = cut_lineage(hits.select("topic", "partition", "offset", "server_time"))
    rows = hits.select("topic", "partition", "offset", t.alias("t"),
                       F.floor(F.col("offset") / range_size).alias("range"))
    in_w = (Window.partitionBy("topic", "partition", "range").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("prev_in", F.max("t").over(in_w))
    summary = rows.groupBy("topic", "partition", "range").agg(F.max("t").alias("range_max"))
    carry_w = (Window.partitionBy("topic", "partition").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("prev_ranges", F.max("range_max").over(carry_w))
    joined = rows.join(summary.select("topic", "partition", "range", "prev_ranges"),
                       ["topic", "partition", "range"])
    prev = F.greatest("prev_in", "prev_ranges")
    lateness = F.greatest(F.coalesce(prev - F.col("t"), F.lit(0)), F.lit(0)) / 1_000_000.0
    return (joined.withColumn("lateness_s", lateness)
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count(F.when(F.col("lateness_s") > threshold_s, 1)).alias("n_out_of_order"),
                 F.max("lateness_s").alias("max_lateness_s")))


def reader_coverage(decoded: DataFrame, schemas: dict[int, tuple[int, str]], subject: str) -> DataFrame:
    """Per registered version of a subject: how many decodable messages it could read.

    ``decoded`` holds framed messages with ``schema_id`` and ``error``.  Messages are
    counted per writer schema (a map-side combined aggregate); which reader can read
    which writer follows Avro schema resolution over the registry's few versions.
    """
    from tidepool.functions import avro

    parsed = {sid: avro.parse_schema(js) for sid, (_, js) in schemas.items()}
    pairs = [(schemas[r][0], r, w, avro.can_read(parsed[w], parsed[r]))
             for r in parsed for w in parsed]
    spark = decoded.sparkSession
    matrix = spark.createDataFrame(
        pairs, "reader_version int, reader_schema_id int, schema_id int, readable boolean")
    per_writer = (good_rows(decoded).groupBy("schema_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    per_writer = per_writer.withColumn("n_decodable", total)
    return (matrix.join(per_writer, "schema_id", "left")
            .groupBy("reader_version", "reader_schema_id")
            .agg(F.coalesce(F.sum(F.when(F.col("readable"), F.col("n"))), F.lit(0)).alias("n_readable"),
                 F.coalesce(F.max("n_decodable"), F.lit(0)).alias("n_decodable"))
            .select(F.lit(subject).alias("subject"), "reader_version", "reader_schema_id",
                    "n_readable", "n_decodable",
                    F.when(F.col("n_decodable") > 0, F.col("n_readable") / F.col("n_decodable"))
                    .alias("share")))
