"""Reports over the decoded hit topic, recomputed in plain Python over the sf0.01 tables."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tidepool.functions import avro
from tidepool.plans import hits, streams, topics
from tests.conftest import data_root

UTC = datetime.timezone.utc


@pytest.fixture(scope="module")
def folder():
    return data_root() / "sf0.01"


@pytest.fixture(scope="module")
def decoded(folder):
    """Positions of the hit topic with their decode outcome, by the closure reader."""
    reg = pq.read_table(folder / "avro_schemas.parquet").to_pylist()
    hit_schemas = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in reg
                   if r["subject"] == "web-hits-value"}
    reader_node = hit_schemas[2]
    readers = {sid: (avro.compile_reader(n), avro.projection(n, reader_node)) for sid, n in hit_schemas.items()
               if avro.can_read(n, reader_node)}
    names = [f["name"] for f in reader_node["fields"]]
    out = {}
    for r in pq.read_table(folder / "hit_messages.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        v = r["value"]
        if v is None:
            out[pos] = (r, None, None)
            continue
        if len(v) < 5:
            out[pos] = (r, "short_frame", None)
        elif v[0] != 0:
            out[pos] = (r, "bad_magic", None)
        elif int.from_bytes(v[1:5], "big") not in hit_schemas:
            out[pos] = (r, "unknown_schema", None)
        else:
            sid = int.from_bytes(v[1:5], "big")
            try:
                rec = avro.decode_exact(readers[sid][0], v, 5)
                out[pos] = (r, None, dict(zip(names, readers[sid][1].apply(rec)), schema_id=sid))
            except avro.AvroError:
                out[pos] = (r, "bad_body", None)
    return out


def ts(micros_or_dt):
    if isinstance(micros_or_dt, int):
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=micros_or_dt)
    return micros_or_dt.astimezone(UTC).replace(tzinfo=None) if micros_or_dt.tzinfo else micros_or_dt


def test_schema_version_mix(spark, folder, decoded):
    per = Counter((ts(r["timestamp"]).date(), rec["schema_id"]) for r, _, rec in decoded.values() if rec)
    per_day = Counter()
    for (d, _), n in per.items():
        per_day[d] += n
    got = {(r.day, r.schema_id): (r.n_messages, round(r.share, 9))
           for r in topics.schema_version_mix(spark, str(folder)).collect()}
    assert got == {k: (n, round(n / per_day[k[0]], 9)) for k, n in per.items()}


def test_ingest_delay_stats(spark, folder, decoded):
    per = defaultdict(list)
    for r, _, rec in decoded.values():
        if rec:
            delay = (ts(r["timestamp"]) - ts(rec["server_time"])) / datetime.timedelta(seconds=1)
            per[ts(rec["server_time"]).date()].append(delay)
    got = {r.day: r for r in topics.ingest_delay_stats(spark, str(folder)).collect()}
    assert set(got) == set(per)
    for d, delays in per.items():
        g = got[d]
        assert g.n_messages == len(delays) and g.n_late == sum(x > 3600 for x in delays)
        assert abs(g.avg_delay_s - sum(delays) / len(delays)) < 1e-6 and abs(g.max_delay_s - max(delays)) < 1e-9


def test_producer_retry_dedup(spark, folder, decoded):
    best = {}
    count = Counter()
    for (t, p, o), (r, _, rec) in decoded.items():
        if not rec:
            continue
        k = (ts(r["timestamp"]), p, o)
        count[rec["hit_id"]] += 1
        if rec["hit_id"] not in best or k < best[rec["hit_id"]][0]:
            best[rec["hit_id"]] = (k, rec)
    got = {r.hit_id: (r.partition, r.offset, r.visitor_id, r.page_url, r.n_deliveries)
           for r in topics.producer_retry_dedup(spark, str(folder)).collect()}
    want = {h: (k[1], k[2], rec["visitor_id"], rec["page_url"], count[h]) for h, (k, rec) in best.items()}
    assert got == want


def test_hit_dead_letter_reasons(spark, folder, decoded):
    want = Counter(err for _, err, _ in decoded.values() if err)
    got = {r.error: r.n_messages for r in topics.dead_letter_reason_counts(spark, str(folder)).collect()
           if r.topic == "web-hits"}
    assert got == dict(want)


def test_profile_dead_letters_keep_their_bytes(spark, folder):
    reg = pq.read_table(folder / "avro_schemas.parquet").to_pylist()
    schemas = {r["schema_id"]: avro.compile_reader(avro.parse_schema(r["schema_json"])) for r in reg
               if r["subject"] == "visitor-profiles-value"}
    want = {}
    for r in pq.read_table(folder / "profile_messages.parquet").to_pylist():
        pos, v = (r["topic"], r["partition"], r["offset"]), r["value"]
        if v is None:
            err = None
        elif len(v) < 5:
            err = "short_frame"
        elif v[0] != 0:
            err = "bad_magic"
        elif int.from_bytes(v[1:5], "big") not in schemas:
            err = "unknown_schema"
        else:
            try:
                avro.decode_exact(schemas[int.from_bytes(v[1:5], "big")], v, 5)
                err = None
            except avro.AvroError:
                err = "bad_body"
        if err is None and r["key"] is None:
            err = "no_key"
        if err:
            want[pos] = (r["key"], v, err)
    got = {(r.topic, r.partition, r.offset): (r.key, r.value, r.error)
           for r in topics.dead_letter_table(spark, str(folder)).collect() if r.topic == "visitor-profiles"}
    assert got == want


@pytest.fixture(scope="module")
def changes(folder):
    """Good profile changes in (offset, partition) order: message row and record, None for a delete."""
    reg = pq.read_table(folder / "avro_schemas.parquet").to_pylist()
    nodes = {r["schema_id"]: avro.parse_schema(r["schema_json"]) for r in reg if r["subject"] == "visitor-profiles-value"}
    readers = {sid: (avro.compile_reader(node), [f["name"] for f in node["fields"]]) for sid, node in nodes.items()}
    out = {}
    for r in pq.read_table(folder / "profile_messages.parquet").to_pylist():
        v, record = r["value"], None
        if v is not None:
            read, names = readers.get(int.from_bytes(v[1:5], "big"), (None, None)) if len(v) >= 5 and v[0] == 0 else (None, None)
            if read is None:
                continue
            try:
                record = dict(zip(names, avro.decode_exact(read, v, 5)))
            except avro.AvroError:
                continue
        out[r["offset"], r["partition"]] = (r, record)
    return [out[k] for k in sorted(out)]


def live(changes, until=None):
    """The profile table: the newest change of each key, unless it is a delete."""
    newest = {r["key"].decode(): (r, record) for r, record in changes if r["key"] is not None and (until is None or ts(r["timestamp"]) <= until)}
    return {key: (r, record) for key, (r, record) in newest.items() if record}


def test_profile_change_log(spark, folder, changes):
    got = {(r.offset, r.partition): (r.visitor_key, r.is_delete, r.updated_at, r.segment, r.opt_out, r.scores)
           for r in topics.profile_change_log(spark, str(folder)).collect()}
    field = lambda record, name: record[name] if record else None
    assert got == {(r["offset"], r["partition"]): (
        r["key"].decode() if r["key"] is not None else None, record is None, ts(record["updated_at"]) if record else None,
        field(record, "segment"), field(record, "opt_out"), dict(record["scores"]) if record else None) for r, record in changes}


def test_streamed_hits_and_batches(spark, folder, decoded):
    unique = {hit["hit_id"]: (hit["visitor_id"], ts(hit["server_time"]), hit["event_type"], hit["page_url"])
              for _, _, hit in decoded.values() if hit}
    rows = streams.streaming_hit_dedup(spark, str(folder)).collect()
    assert {r.hit_id: tuple(r)[1:] for r in rows} == unique and len(rows) == len(unique)
    partitions = len({pos[:2] for pos in decoded})
    assert [tuple(r) for r in streams.micro_batch_run(spark, str(folder)).collect()] == [(0, len(decoded), partitions)]
    stored = pq.read_metadata(folder / "hit_messages.parquet").num_rows
    [batch] = streams.batch_row_count(spark, str(folder)).collect()
    assert (batch.batch_id, batch.n_rows, batch.n_topic_partitions) == (0, stored, partitions)


def test_estimates_stay_within_their_bounds(spark, folder, decoded):
    visitors, delays = defaultdict(set), defaultdict(list)
    for r in pq.read_table(folder / "hit_log.parquet", columns=["visitor_id", "server_time"]).to_pylist():
        visitors[ts(r["server_time"]).date()].add(r["visitor_id"])
    got = {r.day: r.approx_visitors for r in hits.approx_daily_visitors(spark, str(folder)).collect()}
    assert got.keys() == visitors.keys() and all(abs(got[d] - len(v)) <= 0.02 * len(v) for d, v in visitors.items())
    for r, _, hit in decoded.values():
        if hit:
            delays[r["partition"]].append((ts(r["timestamp"]) - ts(hit["server_time"])) / datetime.timedelta(seconds=1))
    for r in topics.approx_ingest_delay_quantiles(spark, str(folder)).collect():
        own = delays.pop(r.partition)
        assert r.n_messages == len(own)
        for share, value in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert below - 0.01 * len(own) - 1 <= share * len(own) <= upto + 0.01 * len(own) + 1
    assert not delays
