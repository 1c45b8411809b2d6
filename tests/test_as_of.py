"""Facts as of each row's moment, and nightly figures, on small made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from tests.test_streaming import fresh
from tidepool.operators import as_of
from tidepool.streaming import restatement

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_goals_take_the_segment_of_their_time(spark):
    """Against a plain scan: late changes, deletes, equal times, visitors without a profile."""
    pick = random.Random(1)
    at = lambda: START + timedelta(minutes=pick.randrange(0, 14 * 1440, 30))
    changes = [(pick.choice("abcd"), at(), pick.randrange(2), offset, pick.random() < 0.2, pick.choice(["new", "loyal", None]))
               for offset in range(200)] + [(None, START, 0, 999, False, "lost")]
    goals = [(i, pick.choice(["a", "b", "c", "d", "e", None]), at(), pick.choice(["goal", "goal", "search"]), pick.choice([None, 0.125, 3.0]))
             for i in range(300)]
    expected = {}
    for _, visitor, time, kind, revenue in goals:
        if kind != "goal":
            continue
        known = [c for c in changes if c[0] is not None and c[0] == visitor and c[1] <= time]
        top = max(known, key=lambda c: (c[3], c[2]), default=None)
        monday = time.date() - timedelta(days=time.weekday())
        group = expected.setdefault((monday, top[5] if top and not top[4] else None), [0, set(), 0])
        group[0] += 1
        group[1] |= {visitor} - {None}
        group[2] += {None: 0, 0.125: 13, 3.0: 300}[revenue]
    hits = spark.createDataFrame(goals, "hit_id long, visitor_id string, server_time timestamp, event_type string, revenue double")
    log = spark.createDataFrame(changes, "visitor_key string, msg_time timestamp, partition int, offset long, is_delete boolean, segment string")
    found = {(r.week, r.segment): [r.n_goals, r.n_visitors, r.revenue_cents] for r in as_of.goal_segments(hits, log).collect()}
    assert found == {k: [n, len(v), c] for k, (n, v, c) in expected.items()}
    assert as_of.goal_segments(hits.limit(0), log).collect() == []


def test_nights_add_revisions_and_keep_earlier_ones(spark):
    root = fresh("figures")
    hit = lambda i, who, day, arrival: (i, who, START + timedelta(days=day), START + timedelta(days=arrival), 1.0)
    schema = "hit_id long, visitor_id string, server_time timestamp, ingested_at timestamp, revenue double"
    first = [hit(1, "a", 0, 0), hit(1, "a", 0, 0), hit(2, "b", 0, 0), hit(3, "a", 1, 1)]
    later = [hit(4, "a", 0, 2), hit(5, "c", 0, 3), hit(6, "a", 3, 3)]
    night = lambda n: date(2026, 3, 2 + n)
    rows = lambda name: sorted((r.day.day, r.published_on.day, r.revision, r.n_hits, r.n_visitors, r.revenue_cents) for r in spark.table(name).collect())
    restatement.publish(spark, spark.createDataFrame(first, schema), "nightly", night(1), f"{root}/nightly")
    assert rows("nightly") == [(2, 2, 1, 2, 2, 200), (3, 3, 1, 1, 1, 100)]
    everything = spark.createDataFrame(first + later, schema)
    for n in (2, 3, 3):
        restatement.publish(spark, everything, "nightly", night(n), f"{root}/nightly")
    restatement.publish(spark, everything, "at_once", night(3), f"{root}/at_once")
    assert rows("nightly") == rows("at_once") == [
        (2, 2, 1, 2, 2, 200), (2, 4, 2, 3, 2, 300), (2, 5, 3, 4, 3, 400), (3, 3, 1, 1, 1, 100), (5, 5, 1, 1, 1, 100)]
