"""One typed hit table from two inputs: the message topic and the landing files.

Both inputs append to a table of arrivals, in any order and any number of batches; the hit
table is a view of each hit's first arrival, topic before files.  Arrivals that are appended
again change nothing, so batches can be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators import decode, landing, messages
from tidepool.session import written
from tidepool.sources.topics import ENVELOPE, distinct_messages
from tidepool.streaming.jobs import DEAD_LETTER_SCHEMA, _at, _start
from tidepool.streaming.tables import create_table

HIT = ("visitor_id", "server_time", "event_type", "page_url", "page_title", "revenue")
ARRIVALS = ("hit_id bigint, source string, at timestamp, file string, part int, number bigint, visitor_id string, "
            "server_time timestamp, event_type string, page_url string, page_title string, revenue double")
QUARANTINE = "file_name string, record_no bigint, reason string"


def create_hit_table(spark: SparkSession, hits: str, table_root: str) -> None:
    """Create the view ``hits``, ``<hits>_arrivals``, ``<hits>_dead_letters`` and ``<hits>_quarantine`` where absent."""
    for suffix, schema in (("arrivals", ARRIVALS), ("dead_letters", DEAD_LETTER_SCHEMA), ("quarantine", QUARANTINE)):
        empty = spark.createDataFrame([], schema)
        create_table(spark, f"{hits}_{suffix}", empty.schema, location=_at(table_root, f"{hits}_{suffix}"))
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {hits} AS
        SELECT hit_id, first.* FROM (
            SELECT hit_id, min_by(struct(source, {", ".join(HIT)}), struct(source = 'file', at, file, part, number)) AS first
            FROM {hits}_arrivals GROUP BY hit_id)""")


def _append(spark: SparkSession, rows: DataFrame, name: str) -> None:
    rows.select(*spark.table(name).columns).write.insertInto(name)
    spark.catalog.refreshTable(name)


def add_messages(stream: DataFrame, registry: DataFrame, hits: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream framed hit messages into the hit table; undecodable ones become dead letters."""
    schemas, spark = decode.subject_schemas(registry, messages.HIT_SUBJECT), stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_framed(distinct_messages(batch, *ENVELOPE.names), schemas, keep_value="errors").persist()
        try:
            bad = decoded.where(F.col("error").isNotNull()).drop("value").withColumnRenamed(decode.RAW_VALUE, "value")
            _append(spark, bad, f"{hits}_dead_letters")
            _append(spark, messages.good_rows(decoded).select(
                "hit_id", F.lit("topic").alias("source"), F.col("timestamp").alias("at"), F.lit("").alias("file"),
                F.col("partition").alias("part"), F.col("offset").alias("number"), *HIT), f"{hits}_arrivals")
        finally:
            decoded.unpersist()

    return _start(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger)


def add_files(files: DataFrame, hits: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream whole landing files (``file_name, modified_at, content``) into the hit table.

    Records that fail validation go to quarantine with their file, number and reason.
    """
    spark = files.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        records = written(landing.validated_records(batch))
        _append(spark, landing.failed_records(records), f"{hits}_quarantine")
        typed = landing.typed_records(records).join(batch.select("file_name", "modified_at"), "file_name")
        _append(spark, typed.select(
            "hit_id", F.lit("file").alias("source"), F.col("modified_at").alias("at"), F.col("file_name").alias("file"),
            F.lit(0).alias("part"), F.col("record_no").alias("number"), "visitor_id", "server_time",
            F.col("event_type__label").alias("event_type"), F.col("event_url").alias("page_url"), "page_title", "revenue"),
            f"{hits}_arrivals")

    return _start(files.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger)
