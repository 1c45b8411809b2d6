"""Index exports, the hit table of two inputs and batch timing, on small made-up rows."""

from __future__ import annotations

import glob
import json
import random
from datetime import datetime, timedelta, timezone

from tests import avro_writer as w
from tests.test_streaming import event_messages, fresh
from tidepool.operators import profiles
from tidepool.operators.hit_log import documents
from tidepool.sources.topics import ENVELOPE, read_archive_stream
from tidepool.streaming.sinks import DocumentFiles, DocumentWriter, deliver, timed

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
FIELDS = ("country", "opt_out")


def test_exports_carry_only_what_changed(spark):
    """Against the whole table rebuilt at every export; the index then equals the last one."""
    pick = random.Random(2)
    log = [(pick.choice("abcdef"), 0, n, START + timedelta(days=min(27, n // 5 + pick.randrange(5))), pick.random() < 0.4,
            pick.choice(["DE", None]), pick.choice([True, None])) for n in range(120)]
    log.append((None, 0, 500, START, False, "DE", True))
    expected, before = [], {}
    for export in (START + timedelta(days=7 * week) for week in range(5)):
        newest = {c[0]: c for c in sorted(log, key=lambda c: c[2]) if c[3] <= export and c[0]}
        now = {key: c[5:] for key, c in newest.items() if not c[4]}
        expected += [(export, k, "update" if k in before else "insert", *v) for k, v in now.items() if k not in before or before[k] != v]
        expected += [(export, k, "delete", None, None) for k in before.keys() - now.keys()]
        before = now
    schema = "visitor_key string, partition int, offset long, msg_time timestamp, is_delete boolean, country string, opt_out boolean"
    changes = profiles.index_changes(spark.createDataFrame(log, schema), FIELDS)
    found = [(r.exported_at.replace(tzinfo=timezone.utc), *r[1:]) for r in changes.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    assert {r[2] for r in found} == {"insert", "update", "delete"}

    folder = fresh("index") + "/documents"
    writer = DocumentWriter(deliver=DocumentFiles(f"file:{folder}"), chunk_size=2)
    for _ in range(2):  # an export that is sent again leaves the same documents
        deliver(changes.coalesce(1).select(documents(changes).alias("document")), writer, 1)
        sent = [json.loads(line) for name in glob.glob(f"{folder}/*.jsonl") for line in open(name)]
        assert sorted((d["visitor_key"], d["exported_at"][:10], d["action"]) for d in sent) == sorted(
            (r[1], r[0].date().isoformat(), r[2]) for r in found)


def test_batches_are_timed(spark):
    rows = event_messages(0, 12, 0) + event_messages(0, 3, 1)
    batch, seen = spark.createDataFrame(rows + rows[:2], ENVELOPE), []
    timed(lambda df, batch_id: seen.append((df.count(), batch_id)), spark, "batch_times", fresh("times") + "/table")(batch, 7)
    assert seen == [(17, 7)]
    found = {r.partition: (r.batch_id, r.n_rows, r.n_bytes, r.batch_s > 0) for r in spark.table("batch_times").collect()}
    assert found == {p: (7, n, sum(len(r[1] or b"") for r in rows if r[3] == p), True) for p, n in ((0, 12), (1, 3))}
