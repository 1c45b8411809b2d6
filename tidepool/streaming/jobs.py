"""Streaming ingest jobs: topics and landing files to tables, tables to documents.

Every job takes a streaming DataFrame (a Kafka source, or a file source over a topic
archive or landing directory), one checkpoint folder per query, and a trigger:
``{"processingTime": "10 seconds"}`` to run until stopped, or ``{"availableNow": True}``
to process everything available and stop.  Jobs return the started ``StreamingQuery``.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import avro, json_text
from tidepool.operators import decode, messages
from tidepool.operators.hit_log import documents
from tidepool.sources.topics import ANY_AGE, ENVELOPE, POSITION, distinct_messages, from_offsets
from tidepool.streaming.sinks import AuditedAppend, DocumentWriter, print_batch, timed
from tidepool.streaming.tables import create_table, sample_schema

DEAD_LETTER_SCHEMA = T.StructType(list(ENVELOPE.fields) + [T.StructField("error", T.StringType())])


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def _at(root: str | None, name: str) -> str | None:
    return f"{root.rstrip('/')}/{name}" if root else None


def ingest_framed_avro(spark: SparkSession, stream: DataFrame, registry: DataFrame, subject: str,
                       target: str, dead_letters: str, audit: str, checkpoint: str,
                       trigger: dict | None = None, provider: str = "parquet",
                       table_root: str | None = None,
                       after_write: Callable[[int], None] | None = None,
                       dedupe: bool = True, partition_by: dict[str, Column] | None = None,
                       throughput: str | None = None) -> StreamingQuery:
    """Decode registry-framed Avro messages and append them to ``target`` exactly once.

    The target is created from the subject's reader schema (position and schema_id
    first) when absent and never dropped.  Undecodable messages go to ``dead_letters``
    with their envelope and reason; tombstones go nowhere.  Each batch's offset ranges
    are audited after its writes; a replayed batch adds no rows.  ``dedupe`` drops
    repeated copies of a position within a batch, as an archive of a topic can hold;
    a Kafka source never repeats a position in a batch, so pass False there to save the
    shuffle.

    ``partition_by`` names further columns, derived from the others, that partition the
    target: ``{"day": utc_date("server_time")}`` puts each hit into the day it happened,
    however late it arrives.

    ``throughput`` names a table that gets each batch's seconds, and its messages and bytes per
    topic partition.
    """
    schemas = decode.subject_schemas(registry, subject)
    reader = decode.default_reader(schemas)
    position = T.StructType([ENVELOPE["topic"], ENVELOPE["partition"], ENVELOPE["offset"],
                             T.StructField("schema_id", T.IntegerType())])
    derived = {name: column.alias(name) for name, column in (partition_by or {}).items()}
    record = avro.record_struct(avro.parse_schema(reader))
    columns = spark.createDataFrame([], T.StructType([*position.fields, *record.fields])).select("*", *derived.values())
    create_table(spark, target, columns.schema, provider=provider, location=_at(table_root, target), partition_by=tuple(derived))
    create_table(spark, dead_letters, DEAD_LETTER_SCHEMA, provider=provider,
                 location=_at(table_root, dead_letters))

    def prepare(batch: DataFrame) -> DataFrame:
        rows = distinct_messages(batch, *ENVELOPE.names) if dedupe else batch.select(*ENVELOPE.names)
        return decode.decode_framed(rows, schemas, reader, keep_value="errors")

    def good(decoded: DataFrame) -> DataFrame:
        rows = messages.good_rows(decoded).select(*POSITION, "schema_id", *record.names)
        # One write task per partition, or several for a large one, keeps the files few.
        return rows.select("*", *derived.values()).hint("rebalance", *derived) if derived else rows

    def bad(decoded: DataFrame) -> DataFrame:
        return (decoded.where(F.col("error").isNotNull())
                .select(*[F.col(decode.RAW_VALUE).alias(c) if c == "value" else F.col(c)
                          for c in ENVELOPE.names], "error"))

    sink = AuditedAppend(spark, audit_table=audit, outputs={target: good, dead_letters: bad},
                         state_dir=f"{checkpoint.rstrip('/')}-batches", prepare=prepare,
                         audit_location=_at(table_root, audit), after_write=after_write)
    write = timed(sink, spark, throughput, _at(table_root, throughput)) if throughput else sink
    writer = (stream.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    query = _start(writer, trigger)
    sink.bind(query.id)
    return query


def preview_bare_avro(stream: DataFrame, writer_json: str, checkpoint: str, mode: str = "PERMISSIVE",
                      sink: str = "console", query_name: str | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Decode unframed Avro with one writer schema, flatten, and print each batch's new rows.

    ``sink`` 'console' prints each batch's size and first rows; 'memory' keeps all rows in an
    in-memory table named ``query_name`` for inspection, on the driver.
    """
    rows = decode.decode_bare(stream, writer_json, mode=mode).writeStream
    writer = rows.foreachBatch(print_batch) if sink == "console" else rows.format(sink)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, trigger)


def report_skipped_files(spark: SparkSession, landing_dir: str, report: str, table_root: str | None = None, depth: int = 6) -> None:
    """Append to ``report`` the landing files that Spark never reads, each once.

    Spark takes files and folders whose names start with ``_`` or ``.`` for unfinished writes.
    """
    create_table(spark, report, spark.createDataFrame([], "file_path string, reason string").schema, location=_at(table_root, report))
    path, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
    files = path(landing_dir).getFileSystem(conf)
    found = [s.getPath().toString() for level in range(depth) for s in files.globStatus(path(f"{landing_dir}/{'*/' * level}[_.]*")) or []]
    rows = spark.createDataFrame([(name, "hidden_name") for name in found], "file_path string, reason string")
    spark.catalog.refreshTable(report)
    rows.join(spark.table(report).select("file_path"), "file_path", "left_anti").write.insertInto(report)
    spark.catalog.refreshTable(report)


def ingest_landing_csv(spark: SparkSession, landing_dir: str, sample_path: str, target: str,
                       checkpoint: str, trigger: dict | None = None, provider: str = "parquet",
                       table_root: str | None = None,
                       max_files_per_trigger: int | None = None,
                       file_format: str = "csv", sep: str = ",") -> StreamingQuery:
    """Append every new file of a landing directory to ``target``.

    The target is created from the sample file's schema when absent (an unsupported
    sample suffix is an error).  ``file_format`` is ``csv`` (the default) or any other file
    source Spark reads, such as ``parquet``.  CSV: ``sep`` separated, a header line,
    double-quote quoting with doubled quotes, quoted line breaks kept, LF or CR LF, a
    leading byte-order mark dropped; an empty unquoted field is null and every other field
    is kept exactly.  The checkpoint records ingested files, so a restart reads only new
    ones.  Every start reports the files that are never read in ``<target>_skipped``.
    """
    report_skipped_files(spark, landing_dir, f"{target}_skipped", table_root)
    schema = sample_schema(spark, sample_path)
    create_table(spark, target, schema, provider=provider, location=_at(table_root, target))
    reader = (spark.readStream.schema(schema).format(file_format)
              .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
    if file_format == "csv":
        reader = (reader.option("header", "true").option("sep", sep).option("multiLine", "true")
                  .option("quote", '"').option("escape", '"').option("nullValue", "\u0000"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.load(landing_dir)
    writer = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 minute"})))
    return writer.toTable(target)


def tail_to_documents(rows: DataFrame, fields: tuple[str, ...], checkpoint: str, writer: DocumentWriter,
                      trigger: dict | None = None) -> StreamingQuery:
    """Deliver each appended row of a table stream as a JSON document of ``fields``.

    One writer is opened per partition and closed with any error.
    """
    docs = rows.select(documents(rows, fields).alias("document"))
    return _start(docs.writeStream.foreach(writer).option("checkpointLocation", checkpoint), trigger)


def run_json_actions(stream: DataFrame, action: Callable[[dict], object] | None, calls_table: str,
                     dead_letters: str, checkpoint: str, spark: SparkSession,
                     trigger: dict | None = None, table_root: str | None = None) -> StreamingQuery:
    """Call ``action`` once per JSON-object message, in offset order within each partition.

    Each batch is repartitioned by topic partition and sorted by offset, so the calls of
    one topic partition run in order in one task; partitions run in parallel.  Ordered
    calls are sequential per topic partition by nature, as in a consumer group; the rows
    stream through the task (the sort spills), and the source's per-trigger limit
    (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``) bounds each batch.  Calls are
    recorded in ``calls_table`` (position and value text); non-objects and unparsable
    values go to ``dead_letters``.  With no action, nothing is called or recorded.  The
    checkpoint makes a restart resume after the last processed batch.
    """
    create_table(spark, calls_table, T.StructType(
        [ENVELOPE["topic"], ENVELOPE["partition"], ENVELOPE["offset"],
         T.StructField("value_text", T.StringType())]), location=_at(table_root, calls_table))
    create_table(spark, dead_letters, DEAD_LETTER_SCHEMA, location=_at(table_root, dead_letters))
    out_schema = "topic string, partition int, offset bigint, value_text string"

    def call_all(batches):
        import json
        decoder = json.JSONDecoder()
        for pdf in batches:
            for text in pdf["value_text"]:
                obj, _ = decoder.raw_decode(text.lstrip())
                action(obj)
            yield pdf

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = json_text.with_repeated_keys(
            distinct_messages(batch, *ENVELOPE.names).where(F.col("value").isNotNull()))
        v = json_text.parse(F.col("value").cast("string"))
        parsed = rows.withColumn("error", json_text.object_error(v)).persist()
        try:
            (parsed.where(F.col("error").isNotNull()).select(*ENVELOPE.names, "error")
             .write.insertInto(dead_letters))
            if action is None:
                return
            objs = (parsed.where(F.col("error").isNull())
                    .select(*POSITION, F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"))
                    .repartition("topic", "partition")
                    .sortWithinPartitions("topic", "partition", "offset"))
            objs.mapInPandas(call_all, out_schema).write.insertInto(calls_table)
        finally:
            spark.catalog.refreshTable(calls_table)
            spark.catalog.refreshTable(dead_letters)
            parsed.unpersist()

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def dedup_hits_stream(stream: DataFrame, registry: DataFrame, target: str, checkpoint: str,
                      spark: SparkSession, watermark: str | None = None,
                      trigger: dict | None = None, table_root: str | None = None) -> StreamingQuery:
    """Stream decoded hits into ``target`` once per hit_id, across batches and restarts.

    Seen hit ids live in the query's state store (kept in the checkpoint).  With a
    ``watermark`` on server_time, ids older than it are forgotten, bounding the state.
    """
    schemas = decode.subject_schemas(registry, messages.HIT_SUBJECT)
    decoded = decode.decode_framed(stream.select(*POSITION, "value"), schemas)
    hits = messages.good_rows(decoded).select("hit_id", "visitor_id", "server_time",
                                              "event_type", "page_url")
    if watermark:
        hits = hits.withWatermark("server_time", watermark).dropDuplicatesWithinWatermark(["hit_id"])
    else:
        hits = hits.dropDuplicates(["hit_id"])
    create_table(spark, target, hits.schema, location=_at(table_root, target))
    w = hits.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    trigger = trigger or {"availableNow": True}
    return w.trigger(**trigger).toTable(target)


def windowed_hit_counts(stream: DataFrame, registry: DataFrame, target: str, checkpoint: str,
                        spark: SparkSession, window: str = "10 minutes",
                        watermark: str = "1 hour", trigger: dict | None = None,
                        table_root: str | None = None) -> StreamingQuery:
    """Hits per event-time window and event type, each window emitted once it closes.

    Repeated copies of a message count once; their positions are kept until the watermark
    passes them.
    """
    schemas = decode.subject_schemas(registry, messages.HIT_SUBJECT)
    decoded = decode.decode_framed(stream.select(*POSITION, "value"), schemas)
    hits = messages.good_rows(decoded)
    counts = (hits.withWatermark("server_time", watermark)
              .dropDuplicatesWithinWatermark(list(POSITION))
              .groupBy(F.window("server_time", window).alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("n_hits"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "event_type", "n_hits"))
    create_table(spark, target, counts.schema, location=_at(table_root, target))
    w = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).toTable(target)


def session_windows(stream: DataFrame, registry: DataFrame, target: str, checkpoint: str,
                    spark: SparkSession, gap: str = "30 minutes", watermark: str = "1 hour",
                    trigger: dict | None = None, table_root: str | None = None) -> StreamingQuery:
    """Visitor sessions as event-time gap windows, each emitted once the watermark passes it.

    Repeated copies of a message count once.
    """
    schemas = decode.subject_schemas(registry, messages.HIT_SUBJECT)
    decoded = decode.decode_framed(stream.select(*POSITION, "value"), schemas)
    hits = messages.good_rows(decoded)
    sessions = (hits.withWatermark("server_time", watermark)
                .dropDuplicatesWithinWatermark(list(POSITION))
                .groupBy(F.session_window("server_time", gap).alias("s"), "visitor_id")
                .agg(F.count(F.lit(1)).alias("n_hits"), F.sum("revenue").alias("revenue"))
                .select("visitor_id", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "n_hits", "revenue"))
    create_table(spark, target, sessions.schema, location=_at(table_root, target))
    w = sessions.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).toTable(target)


def read_from_offsets(stream: DataFrame, starting_offsets: dict[int, int], checkpoint: str,
                      target: str, spark: SparkSession,
                      trigger: dict | None = None, table_root: str | None = None,
                      audit: str | None = None, dedupe: bool = True) -> StreamingQuery:
    """Copy messages at or after per-partition starting offsets into ``target``, each once.

    The first run records its starting offsets beside the checkpoint; every later run on
    the same checkpoint uses the recorded ones and ignores the parameter, as Spark's
    Kafka source does with ``startingOffsets``.  The checkpoint makes each run resume
    after the last processed input.  Appends are audited in ``audit`` (by default
    ``<target>_audit``), so neither a replayed batch nor a position that a later batch
    repeats is written twice.  ``dedupe`` as in the hit ingest.
    """
    recorded = f"{checkpoint.rstrip('/')}-starting-offsets"
    if _exists(spark, recorded):
        text = spark.read.text(recorded).first()[0]
        starting_offsets = {int(k): int(v) for k, v in json.loads(text).items()}
    else:
        (spark.createDataFrame([(json.dumps({str(k): int(v) for k, v in starting_offsets.items()}),)],
                               "value string").coalesce(1).write.text(recorded))
    rows = from_offsets(stream, starting_offsets)
    create_table(spark, target, ENVELOPE, location=_at(table_root, target))
    prepare = (lambda batch: distinct_messages(batch, *ENVELOPE.names)) if dedupe else None
    return _audited(spark, rows, target, audit, checkpoint, table_root, trigger, prepare)


def _audited(spark: SparkSession, rows: DataFrame, target: str, audit: str | None, checkpoint: str,
             table_root: str | None, trigger: dict | None,
             prepare: Callable[[DataFrame], DataFrame] | None) -> StreamingQuery:
    """Start an audited append of one stream to one table."""
    audit = audit or f"{target}_audit"
    sink = AuditedAppend(spark, audit_table=audit, outputs={target: lambda batch: batch},
                         state_dir=f"{checkpoint.rstrip('/')}-batches", prepare=prepare,
                         audit_location=_at(table_root, audit))
    query = _start(rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), trigger)
    sink.bind(query.id)
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def batch_report(stream: DataFrame, target: str, report: str, checkpoint: str,
                 spark: SparkSession, trigger: dict | None = None,
                 table_root: str | None = None) -> StreamingQuery:
    """Append each batch to ``target`` and record its rows and partitions in ``report``.

    The report row (batch id, rows, Spark partitions, topic partitions) comes from
    observed metrics collected while the batch is written, so the batch is read once.
    """
    create_table(spark, target, ENVELOPE, location=_at(table_root, target))
    create_table(spark, report, location=_at(table_root, report), schema=T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("n_rows", T.LongType()),
        T.StructField("n_spark_partitions", T.IntegerType()),
        T.StructField("n_topic_partitions", T.LongType())]))

    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation
        obs = Observation(f"batch_{batch_id}")
        observed = batch.observe(obs, F.count(F.lit(1)).alias("n_rows"),
                                 F.size(F.collect_set(F.struct("topic", "partition")))
                                 .alias("n_topic_partitions"))
        observed.select(*ENVELOPE.names).write.insertInto(target)
        m = obs.get
        spark.createDataFrame([(int(batch_id), int(m["n_rows"]), batch.rdd.getNumPartitions(),
                                int(m["n_topic_partitions"]))], spark.table(report).schema
                              ).write.insertInto(report)
        spark.catalog.refreshTable(report)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def ingest_tracker_json(spark: SparkSession, stream: DataFrame, target: str, dead_letters: str,
                        audit: str, checkpoint: str, trigger: dict | None = None,
                        provider: str = "parquet", table_root: str | None = None,
                        dedupe: bool = True) -> StreamingQuery:
    """Parse tracker JSON into a typed table; values that are not JSON objects are dead letters.

    The table is created if absent; appends are audited per batch like the hit ingest, so a
    restart from the checkpoint adds no duplicates.  ``dedupe`` as in the hit ingest.
    """
    from tidepool.operators import tracker

    sample = tracker.typed_events(tracker.objects(spark.createDataFrame([], ENVELOPE)))
    create_table(spark, target, sample.schema, provider=provider, location=_at(table_root, target))
    create_table(spark, dead_letters, DEAD_LETTER_SCHEMA, provider=provider,
                 location=_at(table_root, dead_letters))

    def prepare(batch: DataFrame) -> DataFrame:
        rows = distinct_messages(batch, *ENVELOPE.names) if dedupe else batch.select(*ENVELOPE.names)
        rows = json_text.with_repeated_keys(rows.where(F.col("value").isNotNull()))
        v = json_text.parse(F.col("value").cast("string"))
        return rows.withColumn("v", v).withColumn("error", json_text.object_error(F.col("v")))

    def good(parsed: DataFrame) -> DataFrame:
        return tracker.typed_events(parsed.where(F.col("error").isNull()))

    def bad(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("error").isNotNull()).select(*ENVELOPE.names, "error")

    sink = AuditedAppend(spark, audit_table=audit, outputs={target: good, dead_letters: bad},
                         state_dir=f"{checkpoint.rstrip('/')}-batches", prepare=prepare,
                         audit_location=_at(table_root, audit))
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query = _start(w, trigger)
    sink.bind(query.id)
    return query


def enrich_hits_stream(spark: SparkSession, stream: DataFrame, registry: DataFrame,
                       profile_table: str, target: str, checkpoint: str,
                       table_root: str | None = None, trigger: dict | None = None,
                       dedupe: bool = True, audit: str | None = None) -> StreamingQuery:
    """Append each decodable hit once, with its visitor's profile as the synced table holds it.

    A stream-static left join: the profile table (for example one kept by
    ``full_sync_stream``) is read again for every micro-batch, so each batch sees the
    state current when it runs; hits without a live profile get null profile columns.
    Appends are audited in ``audit`` (by default ``<target>_audit``).
    """
    schemas = decode.subject_schemas(registry, messages.HIT_SUBJECT)

    def enrich(batch: DataFrame) -> DataFrame:
        rows = distinct_messages(batch, "value") if dedupe else batch.select(*POSITION, "value")
        hits = messages.good_rows(decode.decode_framed(rows, schemas)).select(
            *POSITION, "hit_id", "visitor_id")
        spark.catalog.refreshTable(profile_table)
        profile = spark.table(profile_table).select(
            F.col("visitor_key").alias("visitor_id"), "country", "segment", "lifetime_value")
        return hits.join(profile, "visitor_id", "left").select(
            *POSITION, "hit_id", "visitor_id", "country", "segment", "lifetime_value")

    schema = enrich(spark.createDataFrame([], ENVELOPE)).schema
    create_table(spark, target, schema, location=_at(table_root, target))
    return _audited(spark, stream, target, audit, checkpoint, table_root, trigger, enrich)
