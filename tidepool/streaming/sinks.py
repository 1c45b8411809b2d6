"""Micro-batch sinks: idempotent table appends with offset audit rows, documents, previews.

``foreachBatch`` runs a batch at least once: after a failure between the data write and
the checkpoint commit, the same batch id runs again.  :class:`AuditedAppend` makes such
a replay add nothing.  It records, per (topic, partition), the offset range each batch
wrote, only after the data write succeeded; a batch id already audited is skipped, and
rows whose position the target already holds within the batch's offset range are
dropped before writing, which covers a failure between the data write and the audit.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass
from typing import Callable

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources.topics import POSITION, distinct_messages
from tidepool.streaming.tables import create_table

AUDIT_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("n_messages", T.LongType()),
])


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset, one past the largest, distinct offsets."""
    return (messages.select(*POSITION).distinct()
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n_messages")))


def _in_ranges(ranges: list) -> F.Column:
    """Rows of the given (topic, partition) offset spans [lo, hi]."""
    cond = F.lit(False)
    for r in ranges:
        cond = cond | ((F.col("topic") == r.topic) & (F.col("partition") == r.partition)
                       & F.col("offset").between(r.lo, r.hi))
    return cond


@dataclass
class AuditedAppend:
    """Append the rows of each batch to ``target`` exactly once, keyed by message position.

    Before writing, a batch leaves an intent marker (a small file under ``state_dir``);
    after all outputs are written, it records one audit row per (topic, partition) with
    the offset range it consumed, and one per gap of earlier ranges that late offsets fill.  Batches commit in order, so on a restart a batch id at
    or below the last audited one is skipped, and a batch id with an intent but no audit is
    a re-run of a batch that may have written part of its rows: only then are its rows
    checked against the outputs.  Rows below a partition's committed end (re-deliveries)
    are checked too; everything else is written without reading the outputs, so the cost
    of a batch does not grow with the table.

    Audit rows and markers are keyed by the streaming query's id, which lives in its
    checkpoint: a query started on a fresh checkpoint starts a fresh history.  Call
    :meth:`bind` with the id right after starting the query; batches wait for it.

    ``after_write(batch_id)`` runs between the data writes and the audit write (a hook
    for per-batch side work, and for tests that interrupt a batch there).
    ``prepare`` turns the raw batch into the rows the outputs select from (for example
    decoded messages), one row per message position; it runs once per batch and is kept in
    memory for all outputs.
    ``outputs`` maps a table name to a function of the prepared batch giving the rows
    for it (the target, a dead-letter table, ...); every output carries the position
    columns.
    """

    spark: SparkSession
    audit_table: str
    outputs: dict[str, Callable[[DataFrame], DataFrame]]
    state_dir: str
    prepare: Callable[[DataFrame], DataFrame] | None = None
    audit_location: str | None = None
    after_write: Callable[[int], None] | None = None

    def __post_init__(self):
        create_table(self.spark, self.audit_table, AUDIT_SCHEMA, location=self.audit_location)
        self.query: str | None = None
        self._bound = threading.Event()
        self._until: dict[tuple[str, int], int] | None = None
        self._last_audited = -1
        self._last_intent = -1

    def bind(self, query_id: str) -> None:
        """Key this sink's history by the streaming query id (stable across restarts)."""
        self.query = str(query_id)
        self._bound.set()

    def _fs_path(self, name: str = ""):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.state_dir.rstrip('/')}/{self.query}{name}")
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _mark(self, batch_id: int) -> None:
        p, fs = self._fs_path(f"/intent-{batch_id:020d}")
        fs.create(p, True).close()

    def _load(self) -> None:
        """Committed ends, last audited and last intended batch of this query (once per run)."""
        if self._until is not None:
            return
        mine = F.col("query") == self.query
        rows = (self.spark.table(self.audit_table).where(mine)
                .groupBy("topic", "partition")
                .agg(F.max("until_offset").alias("u"), F.max("batch_id").alias("b")).collect())
        self._until = {(r.topic, r.partition): r.u for r in rows}
        self._last_audited = max([r.b for r in rows], default=-1)
        folder, fs = self._fs_path()
        if fs.exists(folder):
            marks = [st.getPath().getName() for st in fs.listStatus(folder)]
            ids = [int(m.split("-", 1)[1]) for m in marks if m.startswith("intent-")]
            self._last_intent = max(ids, default=-1)

    def committed_until(self) -> dict[tuple[str, int], int]:
        """End of the committed offsets per (topic, partition)."""
        self._load()
        return self._until

    def _committed_end(self) -> F.Column:
        until = self.committed_until()
        if not until:
            return F.lit(None).cast("bigint")
        pairs = []
        for (t, p), u in until.items():
            pairs += [F.lit(f"{t}\u0000{p}"), F.lit(int(u))]
        key = F.concat_ws("\u0000", "topic", F.col("partition").cast("string"))
        return F.create_map(*pairs)[key]

    def batch_ranges(self, batch: DataFrame) -> list:
        """Per (topic, partition) of the batch, in one aggregate: the full offset range and the
        range from the partition's committed end onwards (what the audit records).

        Positions below the committed end are replays or arrive late (see ``late_ranges``);
        either way audited ranges never overlap.
        """
        ends = self._committed_end()
        fresh = F.when(ends.isNull() | (F.col("offset") >= ends), F.col("offset"))
        return (batch.select(*POSITION, fresh.alias("fresh"))
                .groupBy("topic", "partition")
                .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                     F.min("fresh").alias("from_offset"), (F.max("fresh") + 1).alias("until_offset"),
                     F.count("fresh").alias("n_messages"))
                .collect())

    def late_ranges(self, positions: DataFrame, stale: list) -> list:
        """Ranges of the batch that lie below the committed end and that no batch audited yet.

        ``stale`` are the batch's ranges that reach below the end.  The audit rows around
        them leave gaps; positions found in a gap are late, and get one range per gap.
        """
        if not stale:
            return []
        audited = (self.spark.table(self.audit_table).where(F.col("query") == self.query)
                   .withColumnsRenamed({"from_offset": "lo", "until_offset": "hi"}))
        gaps = []
        for r in stale:
            at, end = r.lo, self._until[(r.topic, r.partition)]
            held = audited.where((F.col("topic") == r.topic) & (F.col("partition") == r.partition)
                                 & (F.col("hi") > r.lo) & (F.col("lo") <= r.hi))
            for h in sorted(held.select("lo", "hi").collect()) + [(end, end)]:
                if h[0] > at:
                    gaps.append((r.topic, r.partition, at, h[0]))
                at = max(at, h[1])
        if not gaps:
            return []
        spans = self.spark.createDataFrame(gaps, "topic string, partition int, lo long, hi long")
        return (positions.join(spans, ["topic", "partition"])
                .where((F.col("offset") >= F.col("lo")) & (F.col("offset") < F.col("hi")))
                .groupBy("topic", "partition", "lo")
                .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                     F.count(F.lit(1)).alias("n_messages"))
                .collect())

    def committed(self, batch_id: int) -> bool:
        """Whether this batch id already wrote its audit rows."""
        self._load()
        return batch_id <= self._last_audited

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self._bound.wait(timeout=600):
            raise RuntimeError("the sink was not bound to its streaming query")
        if self.committed(batch_id):
            return
        rerun = batch_id <= self._last_intent
        if not rerun:
            self._mark(batch_id)
            self._last_intent = batch_id
        # Offset ranges come from the raw positions (a narrow read, no decoding), so the
        # prepared batch is first computed, and cached, by the first output's write.
        positions = batch.select(*POSITION).distinct()
        ranges = self.batch_ranges(positions)
        if not ranges:
            return
        if self.prepare is not None:
            batch = self.prepare(batch)
        batch = batch.persist()
        try:
            until = self.committed_until()
            stale = [r for r in ranges if r.lo < until.get((r.topic, r.partition), r.lo)]
            for table_name, make_rows in self.outputs.items():
                target = self.spark.table(table_name)
                rows = make_rows(batch)
                if rerun:
                    rows = _without_held(rows, target, ranges)
                elif stale:
                    below = F.coalesce(F.col("offset") < self._committed_end(), F.lit(False))
                    rows = rows.where(~below).unionByName(
                        _without_held(rows.where(below), target, stale))
                rows.select(*target.columns).write.insertInto(table_name)
                self.spark.catalog.refreshTable(table_name)
            if self.after_write is not None:
                self.after_write(batch_id)
            fresh = [r for r in ranges if r.n_messages > 0]
            consumed = fresh + self.late_ranges(positions, stale)
            audit = self.spark.createDataFrame(
                [(self.query, int(batch_id), r.topic, int(r.partition), int(r.from_offset),
                  int(r.until_offset), int(r.n_messages)) for r in consumed], AUDIT_SCHEMA)
            audit.write.insertInto(self.audit_table)
            self.spark.catalog.refreshTable(self.audit_table)
            for r in fresh:
                self._until[(r.topic, r.partition)] = int(r.until_offset)
            self._last_audited = batch_id
        finally:
            batch.unpersist()


def _without_held(rows: DataFrame, target: DataFrame, ranges: list) -> DataFrame:
    """Rows whose position the target does not hold yet (read only within ``ranges``)."""
    held = target.where(_in_ranges(ranges)).select(*POSITION)
    return rows.join(held, list(POSITION), "left_anti")


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print a batch's size and first rows, for ``foreachBatch``.

    Counting computes every row where it is; Spark's own console sink collects the whole
    batch on the driver to print as many.
    """
    print(f"Batch {batch_id}: {batch.count()} rows")
    batch.show()


class DocumentWriter:
    """Per-partition document writer for ``writeStream.foreach``.

    ``deliver(partition_id, epoch_id, documents)`` gets the partition's documents in
    chunks of at most ``chunk_size`` (a search-engine client would send each chunk as one
    bulk request), so a large partition is never held in memory whole.  With no
    ``deliver`` the documents are printed, one JSON line each.  An error raised while
    processing reaches ``close`` and fails the task, so the batch is retried.
    """

    def __init__(self, column: str = "document", deliver=None, chunk_size: int = 500):
        self.column = column
        self.deliver = deliver
        self.chunk_size = chunk_size

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition_id, self.epoch_id, self.buffer = partition_id, epoch_id, []
        return True

    def _flush(self) -> None:
        if not self.buffer:
            return
        if self.deliver is not None:
            self.deliver(self.partition_id, self.epoch_id, self.buffer)
        else:
            for doc in self.buffer:
                print(doc)
        self.buffer = []

    def process(self, row) -> None:
        self.buffer.append(row[self.column])
        if len(self.buffer) >= self.chunk_size:
            self._flush()

    def close(self, error) -> None:
        if error is not None:
            raise error
        self._flush()


class DocumentFiles:
    """Deliver documents as JSON lines to a folder that all executors share, one file per chunk.

    Chunks are named by batch, partition and number, so a partition that is sent again
    replaces its files.
    """

    def __init__(self, folder: str):
        local = folder.startswith("file:")
        self.files, self.folder = fs.FileSystem.from_uri("/" + folder[5:].lstrip("/") if local else folder)
        self.files.create_dir(self.folder)
        self.part, self.chunk = None, 0

    def __call__(self, partition_id: int, epoch_id: int, documents: list[str]) -> None:
        part = f"batch{epoch_id}-part{partition_id}"
        self.part, self.chunk = part, self.chunk + 1 if part == self.part else 0
        with self.files.open_output_stream(f"{self.folder}/{part}-{self.chunk}.jsonl") as out:
            out.write("".join(f"{document}\n" for document in documents).encode())


def deliver(documents: DataFrame, writer: DocumentWriter, epoch_id: int) -> None:
    """Send the documents of a batch table through a writer, as a stream's ``foreach`` does."""
    def send(rows) -> None:
        writer.open(TaskContext.get().partitionId(), epoch_id)
        error = None
        try:
            for row in rows:
                writer.process(row)
        except Exception as failure:
            error = failure
        writer.close(error)

    documents.foreachPartition(send)


THROUGHPUT = "batch_id bigint, topic string, partition int, n_rows bigint, n_bytes bigint, batch_s double"


def timed(write: Callable[[DataFrame, int], None], spark: SparkSession, report: str,
          location: str | None = None) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, with each batch's duration and size recorded in ``report``.

    One row per topic partition with messages; a batch that runs again is recorded again.
    Bytes are those of the message values, and repeated copies of a message count once.
    """
    create_table(spark, report, spark.createDataFrame([], THROUGHPUT).schema, location=location)

    def run(batch: DataFrame, batch_id: int) -> None:
        start = time.perf_counter()
        write(batch, batch_id)
        seconds = time.perf_counter() - start
        sizes = (distinct_messages(batch.select(*POSITION, F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")), "size")
                 .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("size").alias("n_bytes")))
        sizes.select(F.lit(batch_id).alias("batch_id"), "*", F.lit(seconds).alias("batch_s")).write.insertInto(report)
        spark.catalog.refreshTable(report)

    return run
