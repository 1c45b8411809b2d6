"""Streaming jobs: exactly-once appends across crashes and restarts, resumption, delivery."""

from __future__ import annotations

import glob
import json
import os
import time
import tempfile

import pytest
from tidepool.sources.topics import ENVELOPE, read_archive_stream
from tidepool.streaming import jobs
from tidepool.streaming.sinks import DocumentWriter
from tests import avro_writer as w
from tests.test_avro_codec import EVENT_V1, JAVA_BODIES, registry


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def topic_drop(spark, folder, name, rows):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{folder}/{name}")


def event_messages(start, stop, partition):
    good = w.frame(1, bytes.fromhex(JAVA_BODIES[1][1]))
    rows = []
    for o in range(start, stop):
        value = None if o % 11 == 0 else (b"\x07junk" if o % 7 == 0 else good)
        rows.append((b"k", value, "events", partition, o, None, 0))
    return rows


def test_framed_ingest_is_exactly_once_across_crashes(spark):
    root = fresh("ingest")
    reg = registry(spark, [(1, 1, EVENT_V1)])
    drops = [event_messages(0, 40, 0) + event_messages(0, 25, 1),
             event_messages(40, 90, 0) + event_messages(20, 60, 1)]  # overlap repeats positions
    crashed = []

    def crash_once(batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash between the data write and the audit")

    names = ("ev", "ev_dead", "ev_audit")
    for i, rows in enumerate(drops):
        topic_drop(spark, f"{root}/topic", f"drop={i}", rows)
        for attempt in range(2):
            q = jobs.ingest_framed_avro(spark, read_archive_stream(spark, f"{root}/topic", 1), reg,
                                        "events-value", *names, checkpoint=f"{root}/ck",
                                        table_root=f"{root}/tables", after_write=crash_once)
            try:
                q.awaitTermination()
                break
            except Exception:
                assert attempt == 0
    assert crashed == [1]
    spark.catalog.refreshTable("ev")
    target = spark.table("ev")
    positions = [(r.partition, r.offset) for r in target.select("partition", "offset").collect()]
    expected = {(p, o) for p, stop in ((0, 90), (1, 60)) for o in range(stop) if o % 11 and o % 7}
    assert len(positions) == len(set(positions)) and set(positions) == expected
    dead = {(r.partition, r.offset, r.error) for r in spark.table("ev_dead").collect()}
    assert dead == {(p, o, "bad_magic") for p, stop in ((0, 90), (1, 60))
                    for o in range(stop) if o % 7 == 0 and o % 11}
    audit = spark.table("ev_audit").collect()
    for p in (0, 1):
        ranges = sorted((r.from_offset, r.until_offset) for r in audit if r.partition == p)
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_resume_ignores_starting_offsets_after_the_first_run(spark):
    root = fresh("resume")
    topic_drop(spark, f"{root}/topic", "drop=0", event_messages(0, 30, 0) + event_messages(0, 30, 1))
    for i in range(2):
        if i:
            # Offsets from 20 on are repeated.
            topic_drop(spark, f"{root}/topic", "drop=1", event_messages(20, 40, 0))
        starting = {0: 10} if i == 0 else {0: 35, 1: 25}  # a later run's offsets are ignored
        q = jobs.read_from_offsets(read_archive_stream(spark, f"{root}/topic"), starting,
                                   f"{root}/ck", "copied", spark, table_root=f"{root}/tables")
        q.awaitTermination()
    spark.catalog.refreshTable("copied")
    got = sorted((r.partition, r.offset) for r in spark.table("copied").collect())
    assert got == sorted([(0, o) for o in range(10, 40)] + [(1, o) for o in range(30)])
    spark.sql("DROP TABLE copied")
    spark.sql("DROP TABLE copied_audit")


def test_offsets_below_the_committed_end_are_written_and_audited_once(spark):
    root = fresh("late")
    for i, (start, stop) in enumerate([(10, 20), (30, 40), (0, 35), (0, 40)]):
        topic_drop(spark, f"{root}/topic", f"drop={i}", event_messages(start, stop, 0))
        jobs.read_from_offsets(read_archive_stream(spark, f"{root}/topic"), {}, f"{root}/ck", "late",
                               spark, table_root=f"{root}/tables").awaitTermination()
    spark.catalog.refreshTable("late")
    assert sorted(r.offset for r in spark.table("late").collect()) == list(range(40))
    audit = spark.table("late_audit").select("from_offset", "until_offset", "n_messages").collect()
    assert sorted(map(tuple, audit)) == [(0, 10, 10), (10, 20, 10), (20, 30, 10), (30, 40, 10)]
    spark.sql("DROP TABLE late")
    spark.sql("DROP TABLE late_audit")


def test_documents_reach_a_per_partition_writer(spark):
    root = fresh("docs")
    rows = spark.createDataFrame(
        [("a\"b", None, True, False, True, "view", "https://x/ü"), (None, None, False, True, False, "g", "u")] * 3,
        "session_entry_title string, session_second_title string, is_bounce boolean, is_exit boolean, "
        "is_entry boolean, event_type__label string, event_url string")
    rows.coalesce(1).write.parquet(f"{root}/table")
    stream = spark.readStream.schema(rows.schema).parquet(f"{root}/table")
    out = f"{root}/out"
    os.makedirs(out)

    def deliver(partition_id, epoch_id, docs, folder=out):
        with open(f"{folder}/{epoch_id}-{partition_id}-{len(docs)}-{os.getpid()}.jsonl", "a") as fh:
            fh.write("\n".join(docs) + "\n")

    fields = tuple(rows.columns)
    q = jobs.tail_to_documents(stream, fields, f"{root}/ck", writer=DocumentWriter(deliver=deliver, chunk_size=4))
    q.awaitTermination()
    docs = [json.loads(line) for f in glob.glob(f"{out}/*.jsonl") for line in open(f) if line.strip()]
    assert len(docs) == 6
    assert all(list(d) == list(fields) for d in docs)
    assert sum(d == {"session_entry_title": 'a"b', "session_second_title": None, "is_bounce": True,
                     "is_exit": False, "is_entry": True, "event_type__label": "view",
                     "event_url": "https://x/ü"} for d in docs) == 3


def test_json_actions_run_in_offset_order_per_partition(spark):
    root = fresh("actions")
    texts = ['{"n": %d}' % i for i in range(30)]
    rows = [(None, t.encode(), "tr", i % 3, i, None, 0) for i, t in enumerate(texts)]
    rows += [(None, b"[1]", "tr", 0, 100, None, 0), (None, None, "tr", 1, 101, None, 0)]
    # A deliberately broken character inside a string must not stop the stream.
    rows += [(None, b'{"n": 30, "t": "\xff"}', "tr", 0, 30, None, 0)]
    spark.createDataFrame(list(reversed(rows)), ENVELOPE).coalesce(1).write.parquet(f"{root}/topic/d")
    log = f"{root}/log"
    os.makedirs(log)

    def action(event, folder=log):
        with open(f"{folder}/{os.getpid()}.txt", "a") as fh:
            fh.write(f"{event['n'] % 3},{event['n']}\n")

    q = jobs.run_json_actions(read_archive_stream(spark, f"{root}/topic"), action, "calls", "dead",
                              f"{root}/ck", spark, table_root=f"{root}/tables")
    q.awaitTermination()
    calls = [tuple(map(int, line.split(","))) for f in glob.glob(f"{log}/*.txt") for line in open(f)]
    assert sorted(calls) == sorted((i % 3, i) for i in range(31))
    for p in range(3):
        offsets = [o for part, o in calls if part == p]
        assert offsets == sorted(offsets)
    spark.catalog.refreshTable("dead")
    assert [(r.offset, r.error) for r in spark.table("dead").collect()] == [(100, "not_object")]
    spark.sql("DROP TABLE calls")
    spark.sql("DROP TABLE dead")


PROFILE = {"type": "record", "name": "P", "fields": [
    {"name": "visitor_id", "type": "string"},
    {"name": "score", "type": "long"},
    {"name": "note", "type": ["null", "string"], "default": None}]}


def test_ingest_does_not_depend_on_batch_split(spark):
    reg = registry(spark, [(1, 1, EVENT_V1)])
    root = fresh("split")
    messages = event_messages(0, 50, 0) + event_messages(0, 35, 1) + event_messages(10, 20, 0)
    for i in range(5):
        topic_drop(spark, f"{root}/topic", f"drop={i}", messages[i::5])
    tables = {}
    for per_trigger in (1, 5):
        names = (f"split{per_trigger}", f"split{per_trigger}_dead", f"split{per_trigger}_audit")
        q = jobs.ingest_framed_avro(spark, read_archive_stream(spark, f"{root}/topic", per_trigger), reg,
                                    "events-value", *names, checkpoint=f"{root}/ck{per_trigger}",
                                    table_root=f"{root}/tables{per_trigger}")
        q.awaitTermination()
        for n in names:
            spark.catalog.refreshTable(n)
        good = sorted(tuple(r) for r in spark.table(names[0]).collect())
        dead = sorted((r.partition, r.offset) for r in spark.table(names[1]).collect())
        tables[per_trigger] = (good, dead)
        positions = {(m[3], m[4]) for m in messages}
        tombstones = {(m[3], m[4]) for m in messages if m[1] is None}
        assert len(good) + len(dead) + len(tombstones) == len(positions)
        for n in names:
            spark.sql(f"DROP TABLE {n}")
    assert tables[1] == tables[5]


def test_enriched_hits_see_the_profile_state_of_their_batch(spark):
    from pyspark.sql import types as T

    from tidepool.streaming.jobs import enrich_hits_stream

    hit = {"type": "record", "name": "Hit", "fields": [
        {"name": "hit_id", "type": "long"}, {"name": "visitor_id", "type": "string"}]}
    reg = spark.createDataFrame([(1, "web-hits-value", 1, json.dumps(hit))],
                                "schema_id int, subject string, version int, schema_json string")
    root = fresh("enrich")
    profile_schema = T.StructType([T.StructField("visitor_key", T.StringType()),
                                   T.StructField("country", T.StringType()),
                                   T.StructField("segment", T.StringType()),
                                   T.StructField("lifetime_value", T.DoubleType())])
    spark.createDataFrame([("v1", "DK", "new", 1.0)], profile_schema).write.parquet(f"{root}/p0")
    spark.sql(f"CREATE TABLE live_profiles USING parquet LOCATION '{root}/p0'")

    def hit_rows(start, stop):
        return [(b"v", w.frame(1, w.long_bytes(i) + w.string_bytes("v1" if i % 2 else "v2")),
                 "web-hits", 0, i, None, 0) for i in range(start, stop)]

    for i, (start, stop) in enumerate(((0, 4), (4, 8))):
        if i == 1:  # the sync moved on between the batches
            spark.createDataFrame([("v1", "SE", "loyal", 2.0), ("v2", "NO", "new", 0.5)],
                                  profile_schema).write.parquet(f"{root}/p1")
            spark.sql(f"ALTER TABLE live_profiles SET LOCATION '{root}/p1'")
            spark.catalog.refreshTable("live_profiles")
        topic_drop(spark, f"{root}/topic", f"drop={i}", hit_rows(start, stop))
        q = enrich_hits_stream(spark, read_archive_stream(spark, f"{root}/topic"), reg, "live_profiles",
                               "enriched", f"{root}/ck", table_root=f"{root}/tables")
        q.awaitTermination()
    spark.catalog.refreshTable("enriched")
    got = {r.offset: (r.visitor_id, r.country) for r in spark.table("enriched").collect()}
    assert got == {0: ("v2", None), 1: ("v1", "DK"), 2: ("v2", None), 3: ("v1", "DK"),
                   4: ("v2", "NO"), 5: ("v1", "SE"), 6: ("v2", "NO"), 7: ("v1", "SE")}
    for t in ("enriched", "live_profiles"):
        spark.sql(f"DROP TABLE {t}")


def test_landing_files_of_any_age_are_read(spark):
    root = fresh("ages")
    os.makedirs(f"{root}/in")
    for name, days in (("new.csv", 0), ("old.csv", 400)):
        with open(f"{root}/in/{name}", "w") as fh:
            fh.write(f"a\n{days}\n")
        then = time.time() - days * 86_400
        os.utime(f"{root}/in/{name}", (then, then))
    for batch in range(2):
        q = jobs.ingest_landing_csv(spark, f"{root}/in", f"{root}/in/new.csv", "ages", f"{root}/ck",
                                    {"availableNow": True}, table_root=f"{root}/tables", max_files_per_trigger=1)
        q.awaitTermination()
    spark.catalog.refreshTable("ages")
    assert sorted(int(r.a) for r in spark.table("ages").collect()) == [0, 400]
    spark.sql("DROP TABLE ages")


def test_landing_files_that_spark_skips_are_reported(spark):
    root = fresh("skipped")
    os.makedirs(f"{root}/in/day/.part")
    for name in ("a.csv", "_b.csv", "day/.c.csv", "day/d.csv"):
        with open(f"{root}/in/{name}", "w") as fh:
            fh.write(f"a\n{name}\n")
    for _ in range(2):
        jobs.ingest_landing_csv(spark, f"{root}/in", f"{root}/in/a.csv", "seen", f"{root}/ck", {"availableNow": True},
                                table_root=f"{root}/tables").awaitTermination()
    spark.catalog.refreshTable("seen")
    assert sorted(r.a for r in spark.table("seen").collect()) == ["a.csv", "day/d.csv"]
    skipped = sorted(r.file_path.rsplit("/in/", 1)[1] for r in spark.table("seen_skipped").collect())
    assert skipped == ["_b.csv", "day/.c.csv", "day/.part"]
