"""Streaming jobs run once over everything available (``availableNow``), then read back.

Each job streams one of the given tables (a file source over the input folder, filtered
to that table's file), writes to tables of its own under a fresh folder of the shared
work folder, and returns the resulting table.  With a Kafka source or a landing
directory and a processing-time trigger the same jobs run until stopped.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_date
from tidepool.operators import messages, profiles
from tidepool.operators.hit_log import INDEX_FIELDS
from tidepool.session import is_directory, run_folder, table
from tidepool.sources.topics import ANY_AGE, ENVELOPE
from tidepool.streaming import jobs, unified
from tidepool.streaming.sinks import DocumentFiles, DocumentWriter
from tidepool.streaming.sync import full_sync_stream

#: When the profile table changes over from export files to the topic.
SYNC_START = datetime(2026, 3, 16, tzinfo=timezone.utc)

HIT_COLUMNS = ("topic", "partition", "offset", "schema_id", "hit_id", "visitor_id", "server_time",
               "event_type", "page_url", "page_title", "referrer", "duration_ms", "revenue", "tags",
               "device")


def table_stream(spark: SparkSession, folder: str, name: str, schema=ENVELOPE,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``<folder>/<name>.parquet``, and of files later added to it.

    A table stored as a folder of part files is streamed by its path; a table stored as
    one file is streamed from its folder, filtered to that file name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_back(spark: SparkSession, name: str) -> DataFrame:
    """A table a streaming job wrote, with its file listing refreshed."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def new_table_name(prefix: str) -> str:
    """A fresh table name for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ingest_hits(spark: SparkSession, stream: DataFrame, registry: DataFrame, root: str,
                trigger: dict | None = None, **kw) -> dict[str, str]:
    """Run the hit ingest to completion; returns the names of its tables."""
    names = {"target": new_table_name("hits"), "dead_letters": new_table_name("hit_dead_letters"),
             "audit": new_table_name("hit_offset_audit")}
    q = jobs.ingest_framed_avro(spark, stream, registry, messages.HIT_SUBJECT,
                                names["target"], names["dead_letters"], names["audit"],
                                checkpoint=f"{root}/checkpoint", trigger=trigger,
                                table_root=f"{root}/tables", **kw)
    q.awaitTermination()
    return names


def avro_topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the web-hits topic, decode each message with its writer schema, append the hits."""
    root = run_folder(spark, "avro_topic_to_table")
    names = ingest_hits(spark, table_stream(spark, folder, "hit_messages"),
                        table(spark, folder, "avro_schemas"), root)
    return read_back(spark, names["target"]).select(*HIT_COLUMNS)


def unified_hit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the message topic and of the landing files in one typed table, each hit once."""
    root, hits = run_folder(spark, "unified_hits"), new_table_name("all_hits")
    unified.create_hit_table(spark, hits, f"{root}/tables")
    files = table_stream(spark, folder, "landing_files", schema=table(spark, folder, "landing_files").schema)
    unified.add_files(files, hits, f"{root}/files").awaitTermination()
    unified.add_messages(table_stream(spark, folder, "hit_messages"), table(spark, folder, "avro_schemas"), hits,
                         f"{root}/messages").awaitTermination()
    return read_back(spark, hits)


def partitioned_hit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the web-hits topic into a table partitioned by the day of each hit; one row per day."""
    root = run_folder(spark, "partitioned_hit_ingest")
    names = ingest_hits(spark, table_stream(spark, folder, "hit_messages"), table(spark, folder, "avro_schemas"), root,
                        partition_by={"day": utc_date("server_time")})
    return (read_back(spark, names["target"]).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_hits"), F.min("server_time").alias("first_time"), F.max("server_time").alias("last_time")))


def offset_range_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the hit ingest run over the whole archive as one batch."""
    root = run_folder(spark, "offset_range_commit")
    names = ingest_hits(spark, table_stream(spark, folder, "hit_messages"),
                        table(spark, folder, "avro_schemas"), root)
    return read_back(spark, names["audit"]).select("topic", "partition", "from_offset", "until_offset",
                                              "n_messages")


def json_event_action_run(spark: SparkSession, folder: str) -> DataFrame:
    """Call a user action for every tracker JSON object, in offset order per partition."""
    root = run_folder(spark, "json_event_action_run")
    calls, dead = new_table_name("track_calls"), new_table_name("track_dead_letters")
    q = jobs.run_json_actions(table_stream(spark, folder, "track_messages"), require_object,
                              calls, dead, checkpoint=f"{root}/checkpoint", spark=spark,
                               table_root=f"{root}/tables")
    q.awaitTermination()
    return read_back(spark, calls)


def require_object(event: dict) -> bool:
    """A user action that accepts only JSON objects (the calls table records each call)."""
    if not isinstance(event, dict):
        raise TypeError("action called with a non-object")
    return True


def table_tail_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tail the hit table from its first row and deliver each row as a JSON document."""
    root = run_folder(spark, "table_tail_to_documents")
    hit_schema = table(spark, folder, "hit_log").schema
    rows = table_stream(spark, folder, "hit_log", schema=hit_schema)
    writer = DocumentWriter(deliver=DocumentFiles(f"{root}/documents"), chunk_size=100_000)
    jobs.tail_to_documents(rows, INDEX_FIELDS, f"{root}/checkpoint", writer).awaitTermination()
    return spark.read.text(f"{root}/documents").select(F.col("value").alias("document"))


def streaming_hit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the hit topic into a table, once per hit_id across batches and restarts."""
    root = run_folder(spark, "streaming_hit_dedup")
    target = new_table_name("unique_hits")
    q = jobs.dedup_hits_stream(table_stream(spark, folder, "hit_messages"),
                               table(spark, folder, "avro_schemas"), target,
                               checkpoint=f"{root}/checkpoint", spark=spark,
                               table_root=f"{root}/tables")
    q.awaitTermination()
    return read_back(spark, target)


def windowed_hit_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hit counts per ten-minute event-time window and event type, one-hour watermark."""
    root = run_folder(spark, "windowed_hit_counts")
    target = new_table_name("hit_window_counts")
    q = jobs.windowed_hit_counts(table_stream(spark, folder, "hit_messages"),
                                 table(spark, folder, "avro_schemas"), target,
                                 checkpoint=f"{root}/checkpoint", spark=spark,
                               table_root=f"{root}/tables")
    q.awaitTermination()
    return read_back(spark, target)


def streaming_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor sessions as 30-minute event-time gap windows, emitted past the watermark."""
    root = run_folder(spark, "session_windows")
    target = new_table_name("hit_session_windows")
    q = jobs.session_windows(table_stream(spark, folder, "hit_messages"),
                             table(spark, folder, "avro_schemas"), target,
                             checkpoint=f"{root}/checkpoint", spark=spark,
                               table_root=f"{root}/tables")
    q.awaitTermination()
    return read_back(spark, target)


def track_json_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream tracker JSON into a typed table, dead-lettering non-objects."""
    root = run_folder(spark, "track_json_to_table")
    target, dead, audit = new_table_name("track_events"), new_table_name("track_dead_letters"), new_table_name("track_audit")
    q = jobs.ingest_tracker_json(spark, table_stream(spark, folder, "track_messages"), target, dead,
                                 audit, checkpoint=f"{root}/checkpoint",
                                 table_root=f"{root}/tables")
    q.awaitTermination()
    return read_back(spark, target)


def batch_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and partitions of every micro-batch of the hit topic as it is written."""
    root = run_folder(spark, "batch_row_count")
    target, report = new_table_name("hit_copy"), new_table_name("batch_report")
    q = jobs.batch_report(table_stream(spark, folder, "hit_messages"), target, report,
                          checkpoint=f"{root}/checkpoint", spark=spark,
                               table_root=f"{root}/tables")
    q.awaitTermination()
    return read_back(spark, report)


def micro_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hit ingest once over all available input; one row per micro-batch it ran."""
    root = run_folder(spark, "micro_batch_run")
    names = ingest_hits(spark, table_stream(spark, folder, "hit_messages"),
                        table(spark, folder, "avro_schemas"), root)
    audit = read_back(spark, names["audit"])
    return (audit.groupBy("batch_id")
            .agg(F.sum("n_messages").alias("n_messages"),
                 F.count(F.lit(1)).alias("n_topic_partitions")))


def profile_full_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the profile topic into a table kept equal to the newest live state per visitor."""
    return _synced_profiles(spark, folder, table_stream(spark, folder, "profile_messages"))


def profile_bootstrap_sync(spark: SparkSession, folder: str, start: datetime = SYNC_START) -> DataFrame:
    """Fill the profile table from the export files before ``start``, then apply the topic from there on.

    ``source`` tells which of the two a row comes from.
    """
    seed = profiles.latest_export(table(spark, folder, "profile_files"), start)
    changes = table_stream(spark, folder, "profile_messages").where(F.col("timestamp") >= F.lit(start))
    synced = _synced_profiles(spark, folder, changes, seed=seed)
    return synced.select("visitor_key", "country", "segment", "opt_out", "lifetime_value",
                         F.when(F.col("src_offset") < 0, "file").otherwise("topic").alias("source"))


def _synced_profiles(spark: SparkSession, folder: str, changes: DataFrame, **kw) -> DataFrame:
    root = run_folder(spark, "profile_sync")
    live, dead = new_table_name("profiles"), new_table_name("profile_dead_letters")
    full_sync_stream(spark, changes, table(spark, folder, "avro_schemas"), live, dead, checkpoint=f"{root}/checkpoint",
                     table_root=f"{root}/tables", **kw).awaitTermination()
    return read_back(spark, live)
