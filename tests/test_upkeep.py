"""Upkeep of partitioned tables: results, and that untouched partitions keep their files."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tests import avro_writer as w
from tests.test_streaming import fresh, topic_drop
from tidepool.functions.utc import utc_date
from tidepool.sources.topics import read_archive_stream
from tidepool.streaming import jobs, upkeep

DAY = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
FIELDS = [{"name": "hit_id", "type": "long"}, {"name": "at", "type": {"type": "long", "logicalType": "timestamp-micros"}}]


def hit(offset, day, schema_id=1, tail=b"", partition=0):
    micros = int((DAY + datetime.timedelta(days=day, seconds=offset)).timestamp() * 1_000_000)
    return (b"k", w.frame(schema_id, w.long_bytes(offset) + w.long_bytes(micros) + tail), "hits", partition, offset, None, 0)


def registry(spark, *versions):
    rows = [(i, "hits-value", i, json.dumps({"type": "record", "name": "Hit", "fields": FIELDS + more})) for i, more in versions]
    return spark.createDataFrame(rows, "schema_id int, subject string, version int, schema_json string")


def ingest(spark, root, reg, name, partitioned=True):
    by = {"day": utc_date("at")} if partitioned else None
    jobs.ingest_framed_avro(spark, read_archive_stream(spark, f"{root}/topic", 1), reg, "hits-value", name, f"{name}_dead", f"{name}_audit",
                            checkpoint=f"{root}/ck", table_root=f"{root}/tables", partition_by=by).awaitTermination()
    spark.catalog.refreshTable(name)


def files(spark, name):
    return {r.day.day: r.f for r in spark.table(name).groupBy("day").agg(F.sort_array(F.collect_set("_metadata.file_path")).alias("f")).collect()}


def rows(spark, name):
    return sorted((r.partition, r.offset, r.day.day) for r in spark.table(name).collect())


def test_partitioned_ingest_compaction_and_repair(spark):
    root, reg = fresh("upkeep"), registry(spark, (1, []))
    for drop in range(3):  # the second and third drop bring late hits of the first days
        topic_drop(spark, f"{root}/topic", f"drop={drop}", [hit(drop * 10 + i, i % (drop + 1)) for i in range(10)])
        ingest(spark, root, reg, "byday")
    whole = rows(spark, "byday")
    assert [(p, o) for p, o, _ in whole] == [(0, o) for o in range(30)]
    plan = spark.table("byday").where("day = date'2026-03-03'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan

    before = files(spark, "byday")
    assert len(before[2]) == 3 and len(before[4]) == 1
    report = {r.day.day: (r.n_files_before, r.n_files_after) for r in upkeep.compact(spark, "byday").collect()}
    assert report == {2: (3, 1), 3: (2, 1), 4: (1, 1)}
    after = files(spark, "byday")
    assert after[4] == before[4] and rows(spark, "byday") == whole
    assert upkeep.compact(spark, "byday").where("n_files_before != n_files_after").isEmpty() and files(spark, "byday") == after

    expected = spark.read.schema(spark.table("byday").schema).parquet(*[f for day in after.values() for f in day]).select("topic", "partition", "offset", "schema_id", "hit_id", "at")
    expected = spark.createDataFrame(expected.collect(), expected.schema).withColumn("day", utc_date("at"))
    spark.table("byday").where("offset between 20 and 22").write.insertInto("byday")
    upkeep.erase(spark, "byday", spark.createDataFrame([(5,), (7,)], "hit_id long"), "byday_erased", f"{root}/tables")
    found = upkeep.repair(spark, "byday", expected, keep=("hit_id",))
    assert sorted((r.offset, r.hit_id, r.n_before, r.action) for r in found.collect()) == [
        (5, 5, 0, "append"), (7, 7, 0, "append"), (20, 20, 2, "remove_copy"), (21, 21, 2, "remove_copy"), (22, 22, 2, "remove_copy")]
    assert rows(spark, "byday") == whole
    kept = files(spark, "byday")
    assert upkeep.repair(spark, "byday", expected).isEmpty() and files(spark, "byday") == kept


def test_erased_rows_leave_the_files(spark):
    root = fresh("erase")
    spark.sql(f"CREATE TABLE visits (visitor string, n int, day date) USING parquet PARTITIONED BY (day) LOCATION '{root}/visits'")
    data = [("a", 1, 1), ("b", 2, 1), ("b", 2, 1), ("a", 3, 2), ("a", 4, 2), ("c", 5, 3), (None, 6, 1)]
    spark.createDataFrame(data, "visitor string, n int, d int").selectExpr("visitor", "n", "date_add(date'2026-03-01', d) day").write.insertInto("visits")
    before = files(spark, "visits")
    gone = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "visitor string")
    for _ in range(2):
        upkeep.erase(spark, "visits", gone, "erasures", root)
        stored = spark.read.parquet(f"{root}/visits")
        assert sorted(r.n for r in stored.collect()) == [2, 2, 5, 6]
    assert files(spark, "visits")[4] == before[4]
    assert sorted((r.n_keys, r.n_rows) for r in spark.table("erasures").collect()) == [(0, 0), (1, 3)]


def test_dead_letters_are_replayed_once(spark):
    root = fresh("replay")
    old, new = (1, []), (2, [{"name": "device", "type": ["null", "string"], "default": None}])
    device = w.long_bytes(1) + w.string_bytes("tv")
    topic_drop(spark, f"{root}/topic", "drop=0", [hit(0, 0), hit(1, 0, 2, device), hit(2, 0, 2, device + b"x"), hit(3, 0, 9), hit(4, 0, 2, device)])
    ingest(spark, root, registry(spark, old), "late", partitioned=False)
    assert {r.offset: r.error for r in upkeep.open_letters(spark, "late_dead").collect()} == dict.fromkeys((1, 2, 3, 4), "unknown_schema")
    replay = lambda: sorted(r.offset for r in upkeep.replay_dead_letters(spark, registry(spark, old, new), "hits-value", "late", "late_dead", f"{root}/tables").collect())
    assert replay() == [1, 4]
    left = {r.offset: r.error for r in upkeep.open_letters(spark, "late_dead").collect()}
    assert left.keys() == {2, 3} and left[3] == "unknown_schema" != left[2]
    # As after a replay that stopped before it recorded anything.
    spark.createDataFrame([], spark.table("late_dead_replays").schema).write.insertInto("late_dead_replays", overwrite=True)
    spark.catalog.refreshTable("late_dead_replays")
    assert replay() == replay() == []
    assert sorted((r.offset, r.device) for r in spark.table("late").collect()) == [(0, None), (1, "tv"), (4, "tv")]
    assert {r.offset for r in upkeep.open_letters(spark, "late_dead").collect()} == {2, 3}
