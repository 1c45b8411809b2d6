"""Upkeep of ingested tables: compaction, erasure, repair from the archive, replay of dead letters.

Jobs that change stored rows replace whole partitions, through Spark's dynamic partition
overwrite: the new files of all partitions are written first and take their places when the
write commits, so a run that fails before leaves the table as it was.  Only partitions that
need a change are read and written.  No other job should write to them meanwhile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import decode, messages
from tidepool.session import run_folder, written
from tidepool.sources.topics import ENVELOPE, POSITION
from tidepool.streaming.jobs import _at
from tidepool.streaming.tables import add_missing_columns, create_table

FILE_BYTES = 128 << 20


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    columns = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if not columns:
        raise ValueError(f"{table} has no partitions")
    return columns


def _replacing(spark: SparkSession) -> SparkSession:
    """A session whose overwrites replace only the partitions they write to."""
    session = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


def _within(partitions: list, columns: list[str]) -> Column:
    """Rows of the given partitions."""
    one = lambda p: reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(p[c])) for c in columns])
    return reduce(Column.__or__, map(one, partitions), F.lit(False))


def compact(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files within each partition of ``table``; rows and their partitions stay.

    A partition is rewritten if it has more files than its size needs.  Returns ``n_files_before``
    and ``n_files_after`` per partition.
    """
    session, parts = _replacing(spark), _partition_columns(spark, table)

    def sizes(name: str) -> DataFrame:
        session.catalog.refreshTable(table)
        files = session.table(table).select(*parts, "_metadata.file_path", "_metadata.file_size").distinct()
        return files.groupBy(*parts).agg(F.count(F.lit(1)).alias(name), F.sum("file_size").alias("n_bytes"))

    before = written(sizes("n_files_before"))
    needed = F.ceil(F.col("n_bytes") / file_bytes).cast("int")
    plan = before.where(F.col("n_files_before") > needed).select(*parts, needed.alias("_n")).collect()
    if plan:
        held = session.table(table)
        wanted = session.createDataFrame(plan, held.select(*parts).schema.add("_n", "integer")).toDF(*[f"_{p}" for p in parts], "_n")
        same = reduce(Column.__and__, [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts])
        rows = (held.where(_within(plan, parts)).withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
                .join(F.broadcast(wanted), same))
        (rows.repartition(sum(p["_n"] for p in plan), *parts, F.pmod(F.xxhash64("_file", "_row"), F.col("_n"))).select(*held.columns)
         .write.insertInto(table, overwrite=True))
    after = written(sizes("n_files_after"))
    spark.catalog.refreshTable(table)
    return before.drop("n_bytes").join(after.drop("n_bytes"), parts)


def erase(spark: SparkSession, table: str, keys: DataFrame, audit: str, table_root: str | None = None) -> None:
    """Remove the rows of ``table`` whose key is in the only column of ``keys``, from its files too.

    The number of keys found and of rows erased is appended to ``audit``.
    """
    session, parts, key = _replacing(spark), _partition_columns(spark, table), keys.columns[0]
    folder = run_folder(spark, "erase")
    keys.where(F.col(key).isNotNull()).distinct().write.parquet(folder)
    gone = session.read.parquet(folder)
    create_table(spark, audit, spark.createDataFrame([], "erased_at timestamp, n_keys long, n_rows long").schema, location=_at(table_root, audit))
    session.catalog.refreshTable(table)
    held = session.table(table)
    found = held.join(gone, key, "left_semi").groupBy(*parts, key).agg(F.count(F.lit(1)).alias("n"))
    found = written(found)
    affected = found.groupBy(*parts).agg(F.sum("n").alias("n")).collect()
    if affected:
        within = held.where(_within(affected, parts))
        sizes = {tuple(r[p] for p in parts): r["count"] for r in within.groupBy(*parts).count().collect()}
        within.join(gone, key, "left_anti").hint("rebalance", *parts).select(*held.columns).write.insertInto(table, overwrite=True)
        for r in affected:
            if sizes[tuple(r[p] for p in parts)] == r["n"]:  # nothing left that would replace it
                _empty(session, table, {p: r[p] for p in parts})
    spark.catalog.refreshTable(table)
    (found.agg(F.current_timestamp().alias("erased_at"), F.countDistinct(key).alias("n_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
     .write.insertInto(audit))
    spark.catalog.refreshTable(audit)


def _empty(session: SparkSession, table: str, partition: dict) -> None:
    """Replace a partition by nothing."""
    columns = session.table(table).drop(*partition).schema
    session.createDataFrame([], columns).createOrReplaceTempView("_tidepool_nothing")
    text = lambda value: str(value).replace("\\", "\\\\").replace("'", "\\'")
    values = ", ".join(f"`{name}` = " + ("null" if value is None else f"'{text(value)}'") for name, value in partition.items())
    session.sql(f"INSERT OVERWRITE {table} PARTITION ({values}) SELECT * FROM _tidepool_nothing")


def repair(spark: SparkSession, table: str, expected: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Make ``table`` hold every row of ``expected`` once, told by topic, partition and offset.

    Lost rows are appended, surplus copies removed; rows it holds once stay as they are.
    Returns the positions that differed, with the columns to ``keep``, ``n_before`` and ``action``.
    A run that stops half way is completed by the next one.
    """
    session, parts = _replacing(spark), _partition_columns(spark, table)
    spark.catalog.refreshTable(table)
    held = spark.table(table)
    counts = held.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n_before"))
    differing = written(expected.select(*POSITION, *keep).join(counts, list(POSITION), "left")
                        .withColumn("n_before", F.coalesce("n_before", F.lit(0))).where("n_before != 1")
                        .withColumn("action", F.when(F.col("n_before") == 0, "append").otherwise("remove_copy")))
    surplus = differing.where("n_before > 1")
    affected = held.join(surplus, list(POSITION), "left_semi").select(*parts).distinct().collect()
    if affected:
        session.catalog.refreshTable(table)
        (session.table(table).where(_within(affected, parts)).dropDuplicates(list(POSITION))
         .hint("rebalance", *parts).write.insertInto(table, overwrite=True))
    lost = expected.join(differing.where("n_before = 0"), list(POSITION), "left_semi")
    lost.select(*held.columns).hint("rebalance", *parts).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return differing


def open_letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    """Dead letters that no replay has appended, each with the reason that applied last."""
    letters, replays = spark.table(dead_letters), f"{dead_letters}_replays"
    if not spark.catalog.tableExists(replays):
        return letters
    latest = (spark.table(replays).groupBy(*POSITION)
              .agg(F.max_by(F.struct("error"), F.col("replayed_at")).alias("_last")))
    now = F.when(F.col("_last").isNull(), F.col("error")).otherwise(F.col("_last.error"))
    return letters.join(latest, list(POSITION), "left").withColumn("error", now).where("error is not null").select(*letters.columns)


def replay_dead_letters(spark: SparkSession, registry: DataFrame, subject: str, target: str, dead_letters: str,
                        table_root: str | None = None) -> DataFrame:
    """Decode open dead letters again and append to ``target`` those that now decode.

    ``<dead_letters>_replays`` records what became of each: no error if it was appended,
    else the reason that applies now.  Letters whose rows ``target`` already holds, because
    a replay stopped before it recorded them, are only recorded.  Columns that a schema
    registered since has brought are added to ``target``.  Returns the positions appended.
    """
    replays = f"{dead_letters}_replays"
    state = spark.createDataFrame([], "topic string, partition int, offset long, error string, replayed_at timestamp").schema
    create_table(spark, replays, state, location=_at(table_root, replays))
    for name in (target, dead_letters, replays):
        spark.catalog.refreshTable(name)
    schemas = decode.subject_schemas(registry, subject)
    decoded = written(decode.decode_framed(open_letters(spark, dead_letters).select(*ENVELOPE.names), schemas, decode.default_reader(schemas)))
    good = messages.good_rows(decoded)
    add_missing_columns(spark, target, good.drop("error", *[c for c in ENVELOPE.names if c not in POSITION]).schema)
    held = spark.table(target)
    fresh = written(good.join(held.select(*POSITION), list(POSITION), "left_anti").select(*held.columns))
    fresh.write.insertInto(target)
    spark.catalog.refreshTable(target)
    decoded.select(*POSITION, "error", F.current_timestamp().alias("replayed_at")).write.insertInto(replays)
    spark.catalog.refreshTable(replays)
    return fresh.select(*POSITION)
