"""Offset-range stitching must not change results, for any offsets and range sizes."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tidepool.operators import messages, profiles, topic_audit
from tests.test_ordered_scans import EPOCH, changes_frame

offsets = st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(p0=offsets, p1=offsets, size=st.integers(min_value=1, max_value=9))
def test_offset_gaps_for_any_offsets(spark, p0, p1, size):
    rows, expected = [], set()
    for p, offs in ((0, p0), (1, p1)):
        distinct = sorted(set(offs))
        rows += [("t", p, o) for o in offs]
        expected |= {("t", p, a + 1, b, b - a - 1) for a, b in zip(distinct, distinct[1:]) if b > a + 1}
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    assert {tuple(r) for r in topic_audit.offset_gaps(df, range_size=size).collect()} == expected


changes = st.lists(st.tuples(st.sampled_from(["hot", "k"]), st.integers(0, 1), st.integers(0, 40), st.booleans()),
                   min_size=1, max_size=30, unique_by=lambda c: (c[1], c[2]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=changes, size=st.integers(min_value=1, max_value=7))
def test_version_history_for_any_changes(spark, items, size):
    rows = [Row(visitor_key=k, topic="p", partition=p, offset=o, msg_time=EPOCH, is_delete=d,
                visitor_id=None if d else k, updated_at=None, country=None if d else f"c{o}{p}",
                language=None, segment=None, opt_out=None, email_sha256=None,
                lifetime_value=None, scores=None) for k, p, o, d in items]
    per = {}
    for r in rows:
        per.setdefault(r.visitor_key, []).append(r)
    expected = set()
    for k, rs in per.items():
        rs.sort(key=lambda r: (r.offset, r.partition))
        version = 0
        for i, r in enumerate(rs):
            if r.is_delete:
                continue
            version += 1
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            expected.add((k, version, r.offset, nxt.offset if nxt else None, bool(nxt and nxt.is_delete),
                          nxt is None, r.country))
    got = {(r.visitor_key, r.version, r.src_offset, r.next_offset, r.ended_by_delete, r.is_current, r.country)
           for r in profiles.history_scd2(changes_frame(spark, rows), range_size=size).collect()}
    assert got == expected


times = st.lists(st.integers(min_value=0, max_value=3000), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(t0=times, t1=times, size=st.integers(min_value=1, max_value=9))
def test_event_time_disorder_for_any_times(spark, t0, t1, size):
    rows, expected = [], {}
    for p, ts in ((0, t0), (1, t1)):
        seen, late, worst = None, 0, 0.0
        for o, t in enumerate(ts):
            lateness = max((seen - t) if seen is not None else 0, 0)
            late += lateness > 600
            worst = max(worst, float(lateness))
            seen = t if seen is None else max(seen, t)
            rows.append(("t", p, o * 3, EPOCH + datetime.timedelta(seconds=t)))
        expected[("t", p)] = (len(ts), late, worst)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, server_time timestamp")
    got = {(r.topic, r.partition): (r.n_messages, r.n_out_of_order, r.max_lateness_s)
           for r in messages.event_time_disorder(df, range_size=size).collect()}
    assert got == expected
