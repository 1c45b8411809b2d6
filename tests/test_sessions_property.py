"""Sessions must not depend on the bucket size, for any hit times (property-based)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import sessions
from tests.test_ordered_scans import EPOCH, brute_sessions, micros

SCHEMA = ("hit_id bigint, visitor_id string, server_time timestamp, page_title string, "
          "page_url string, revenue double")


def frame(spark, rows):
    return spark.createDataFrame(
        [(h, v, EPOCH + datetime.timedelta(microseconds=t), title, f"/p{h % 7}", rev)
         for h, v, t, title, rev in rows], SCHEMA)


GAP = 30 * 60 * 1_000_000

steps = st.sampled_from([0, 1, GAP - 1, GAP, GAP + 1, 60_000_000, 7 * GAP, 90_000_000_000])
visits = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), steps), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(visits=visits, bucket=st.sampled_from([1, 59, 1800, 86_400]))
def test_sessions_for_any_times_and_buckets(spark, visits, bucket):
    clock = {}
    rows = []
    for hit_id, (visitor, step) in enumerate(visits):
        clock[visitor] = clock.get(visitor, 0) + step
        rows.append((hit_id, visitor, clock[visitor], f"t{hit_id % 3}", None))
    expected = brute_sessions(rows)
    got = sessions.session_fields(frame(spark, rows), bucket_seconds=bucket).collect()
    assert {r.hit_id: (r.visitor_id, micros(r.session_start), r.hit_seq, r.is_entry, r.is_exit,
                       r.is_bounce, r.session_entry_title, r.session_second_title) for r in got} == expected
