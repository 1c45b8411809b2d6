"""Topic sources: Kafka topics and topic archives in the Kafka envelope schema.

Every operator downstream takes a DataFrame in the envelope schema, so the same code runs
on ``spark.readStream.format("kafka")`` and on a Parquet archive of a topic.  An archive
can hold a re-delivered batch twice; a message is identified by (topic, partition, offset)
and its copies are exact, so :func:`distinct_messages` keeps one row per position.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = ("topic", "partition", "offset")

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


#: Option value that lets a file stream read files of any age; by default it skips those
#: a week older than the newest one seen.
ANY_AGE = "36500d"


class DataLossError(RuntimeError):
    """A requested starting offset is no longer held by the topic."""


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic archive (Parquet files in the envelope schema)."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_archive_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic archive directory; new files become new micro-batches.

    Files are looked up in every sub-folder, whatever its name.
    """
    reader = (spark.readStream.schema(ENVELOPE).format("parquet")
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str | Mapping[int, int] = "earliest",
               fail_on_data_loss: bool = True, streaming: bool = True,
               **options: str) -> DataFrame:
    """Subscribe to one topic, all partitions in parallel (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", _offsets_option(topic, starting_offsets))
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _offsets_option(topic: str, starting: str | Mapping[int, int]) -> str:
    if isinstance(starting, str):
        return starting
    import json
    return json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})


def distinct_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per (topic, partition, offset), keeping the given columns.

    Rows that share a position are exact copies of one message, so a plain ``distinct``
    over the projected columns keeps one of each: a hash aggregate, combined map-side.
    Projecting first keeps the shuffle as narrow as the caller's need.
    """
    cols = list(dict.fromkeys(list(POSITION) + list(columns)))
    return messages.select(*cols).distinct()


def topic_scan(messages: DataFrame, topic: str,
               starting_offsets: str | Mapping[int, int] = "earliest",
               fail_on_data_loss: bool = True) -> DataFrame:
    """Envelope rows of one topic from a starting position, one row per message.

    ``starting_offsets`` is 'earliest' or ``{partition: offset}`` (other partitions start
    at their earliest offset).  When a requested offset is below the earliest offset the
    archive still holds, the messages in between are lost: that raises
    :class:`DataLossError` unless ``fail_on_data_loss`` is False.
    """
    rows = messages.where(F.col("topic") == topic)
    if isinstance(starting_offsets, str):
        if starting_offsets != "earliest":
            raise ValueError("an archive scan starts at 'earliest' or at explicit offsets")
        return distinct_messages(rows, *ENVELOPE.names).select(*ENVELOPE.names)
    if fail_on_data_loss and starting_offsets:
        check_offsets_available(rows, starting_offsets)
    return (distinct_messages(from_offsets(rows, starting_offsets), *ENVELOPE.names)
            .select(*ENVELOPE.names))


def from_offsets(messages: DataFrame, starting_offsets: Mapping[int, int]) -> DataFrame:
    """Keep messages at or after their partition's starting offset."""
    if not starting_offsets:
        return messages
    start = F.lit(None).cast("bigint")
    for p, o in starting_offsets.items():
        start = F.when(F.col("partition") == int(p), F.lit(int(o))).otherwise(start)
    return messages.where(start.isNull() | (F.col("offset") >= start))


def check_offsets_available(messages: DataFrame, starting_offsets: Mapping[int, int]) -> None:
    """Raise when a requested offset lies before the earliest one held (one small aggregate)."""
    parts = [int(p) for p in starting_offsets]
    earliest = {r.partition: r.lo for r in (messages.where(F.col("partition").isin(parts))
                                            .groupBy("partition").agg(F.min("offset").alias("lo"))
                                            .collect())}
    lost = {p: (o, earliest[p]) for p, o in starting_offsets.items()
            if p in earliest and int(o) < earliest[p]}
    if lost:
        raise DataLossError(f"offsets no longer available (requested, earliest): {lost}")


def payload_project(messages: DataFrame, keep_position: bool = True, dedupe: bool = True) -> DataFrame:
    """Keep each message's value, with its position, and drop the rest of the envelope.

    Pass ``dedupe=False`` on a Kafka stream, as for :func:`text_scan`.
    """
    if not keep_position:
        return messages.select("value")
    rows = distinct_messages(messages, "value") if dedupe else messages
    return rows.select(*POSITION, "value")


def text_scan(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Key and value as UTF-8 text with the position, one row per message.

    ``dedupe`` drops the repeated copies that an archive can hold.  Pass False on a Kafka
    stream: it repeats no position, and a stream would keep every message in its state.
    """
    rows = distinct_messages(messages, "key", "value") if dedupe else messages
    return rows.select(*POSITION,
                       F.col("key").cast("string").alias("key_text"),
                       F.col("value").cast("string").alias("value_text"))
