"""Operators that order rows inside fixed buckets, checked against plain Python.

Bucket and range sizes are made tiny here so that sessions, gaps and running maxima
cross many bucket edges; one visitor (or key) carries most of the rows.
"""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from pyspark.sql import Row

from tidepool.operators import messages, profiles, sessions, topic_audit

EPOCH = datetime.datetime(2026, 3, 2)
GAP = 30 * 60 * 1_000_000


def made_up_hits(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    clock = {v: 0 for v in ("hot", "a", "b", "c")}
    for hit_id in range(n):
        v = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        step = rnd.choice([0, 1, 60, 600, 1700, 1800, 1801, 4000, 90000]) * 1_000_000
        clock[v] += step
        t = clock[v] if rnd.random() < 0.9 else max(0, clock[v] - rnd.randint(0, 7200) * 1_000_000)
        title = rnd.choice(["Home", "Cart", None, "Ünï", "a,b"])
        rows.append((hit_id, v, t, title, rnd.choice([None, 1.5, 2.25])))
    return rows


def brute_sessions(rows):
    out = {}
    by_v = defaultdict(list)
    for r in rows:
        by_v[r[1]].append(r)
    for v, hs in by_v.items():
        hs.sort(key=lambda h: (h[2], h[0]))
        groups, cur = [], []
        for h in hs:
            if cur and h[2] - cur[-1][2] > GAP:
                groups.append(cur)
                cur = []
            cur.append(h)
        groups.append(cur)
        for g in groups:
            for i, h in enumerate(g, 1):
                out[h[0]] = (v, g[0][2], i, i == 1, i == len(g), len(g) == 1, g[0][3],
                             g[1][3] if len(g) > 1 else None)
    return out


def hits_frame(spark, rows):
    return spark.createDataFrame(
        [Row(hit_id=h, visitor_id=v, server_time=EPOCH + datetime.timedelta(microseconds=t),
             page_title=title, page_url=f"/p{h % 7}", revenue=rev)
         for h, v, t, title, rev in rows])


def micros(ts):
    return int((ts - EPOCH) / datetime.timedelta(microseconds=1))


def test_sessions_match_brute_force_across_buckets(spark):
    for seed in (1, 2):
        rows = made_up_hits(seed)
        expected = brute_sessions(rows)
        for bucket in (60, 3600):
            got = sessions.session_fields(hits_frame(spark, rows), bucket_seconds=bucket).collect()
            assert len(got) == len(rows)
            for r in got:
                assert (r.visitor_id, micros(r.session_start), r.hit_seq, r.is_entry, r.is_exit,
                        r.is_bounce, r.session_entry_title, r.session_second_title) == expected[r.hit_id]


def test_session_summary_matches_brute_force(spark):
    rows = made_up_hits(3)
    per = defaultdict(list)
    for h in rows:
        v, start, seq = brute_sessions(rows)[h[0]][:3]
        per[(v, start)].append((seq, h))
    got = {(r.visitor_id, micros(r.session_start)): r
           for r in sessions.session_summary(hits_frame(spark, rows), bucket_seconds=120).collect()}
    assert set(got) == set(per)
    for key, hs in per.items():
        hs.sort()
        r = got[key]
        revs = [h[4] for _, h in hs if h[4] is not None]
        assert r.n_hits == len(hs)
        assert r.entry_url == f"/p{hs[0][1][0] % 7}" and r.exit_url == f"/p{hs[-1][1][0] % 7}"
        assert micros(r.session_end) == hs[-1][1][2]
        assert (r.revenue is None and not revs) or abs(r.revenue - sum(revs)) < 1e-9


def test_offset_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    rows, expected = [], set()
    for p in range(3):
        offsets = sorted(rnd.sample(range(200), 60))
        rows += [("t", p, o) for o in offsets] + [("t", p, offsets[0])]
        for a, b in zip(offsets, offsets[1:]):
            if b > a + 1:
                expected.add(("t", p, a + 1, b, b - a - 1))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    for size in (4, 1 << 20):
        got = {tuple(r) for r in topic_audit.offset_gaps(df, range_size=size).collect()}
        assert got == expected


def test_event_time_disorder_matches_brute_force(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for p in range(2):
        times = [rnd.randint(0, 5000) for _ in range(80)]
        seen, late, worst = None, 0, 0.0
        for o, t in enumerate(times):
            lateness = max((seen - t) if seen is not None else 0, 0)
            late += lateness > 600
            worst = max(worst, float(lateness))
            seen = t if seen is None else max(seen, t)
            rows.append(("t", p, o, EPOCH + datetime.timedelta(seconds=t)))
        expected[("t", p)] = (len(times), late, worst)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, server_time timestamp")
    for size in (3, 1 << 20):
        got = {(r.topic, r.partition): (r.n_messages, r.n_out_of_order, r.max_lateness_s)
               for r in messages.event_time_disorder(df, range_size=size).collect()}
        assert got == expected


def made_up_changes(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        key = "hot" if rnd.random() < 0.5 else rnd.choice(["k1", "k2", "k3", None])
        p = rnd.choice([0, 1])
        delete = rnd.random() < 0.2
        rows.append(Row(visitor_key=key, topic="p", partition=p, offset=i // 2 + rnd.randint(0, 3),
                        msg_time=EPOCH + datetime.timedelta(hours=i), is_delete=delete,
                        visitor_id=None if delete else key, updated_at=None, country=None if delete else f"c{i}",
                        language=None, segment=None, opt_out=None, email_sha256=None,
                        lifetime_value=None if delete else float(i), scores=None))
    seen, unique = set(), []
    for r in rows:
        if (r.partition, r.offset) not in seen:
            seen.add((r.partition, r.offset))
            unique.append(r)
    return unique


def changes_frame(spark, rows):
    return spark.createDataFrame(rows, (
        "visitor_key string, topic string, partition int, offset bigint, msg_time timestamp, "
        "is_delete boolean, visitor_id string, updated_at timestamp, country string, language string, "
        "segment string, opt_out boolean, email_sha256 string, lifetime_value double, "
        "scores map<string,bigint>"))


def test_profile_sync_and_history_match_brute_force(spark):
    rows = made_up_changes(11)
    per = defaultdict(list)
    for r in rows:
        if r.visitor_key is not None:
            per[r.visitor_key].append(r)
    sync, history = {}, set()
    for k, rs in per.items():
        rs.sort(key=lambda r: (r.offset, r.partition))
        if not rs[-1].is_delete:
            sync[k] = (rs[-1].partition, rs[-1].offset, rs[-1].country)
        version = 0
        for i, r in enumerate(rs):
            if r.is_delete:
                continue
            version += 1
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            history.add((k, version, r.offset, nxt.offset if nxt else None,
                         bool(nxt and nxt.is_delete), nxt is None, r.country))
    df = changes_frame(spark, rows)
    got = {r.visitor_key: (r.src_partition, r.src_offset, r.country)
           for r in profiles.sync_state(df).collect()}
    assert got == sync
    for size in (2, 1 << 20):
        got_h = {(r.visitor_key, r.version, r.src_offset, r.next_offset, r.ended_by_delete,
                  r.is_current, r.country) for r in profiles.history_scd2(df, range_size=size).collect()}
        assert got_h == history


def test_session_field_audit_counts_disagreements(spark):
    rows = made_up_hits(21, n=200)
    truth = brute_sessions(rows)
    stored = []
    flipped = {"is_exit": 0, "session_second_title": 0}
    for i, (h, v, t, title, rev) in enumerate(rows):
        _, _, _, entry, exit_, bounce, t1, t2 = truth[h]
        if i % 9 == 0:  # made-up corruption of the stored flag
            exit_ = not exit_
            flipped["is_exit"] += 1
        if i % 13 == 0:  # made-up corruption of the stored title
            t2 = "wrong"
            flipped["session_second_title"] += (truth[h][7] != "wrong")
        stored.append(Row(hit_id=h, visitor_id=v, server_time=EPOCH + datetime.timedelta(microseconds=t),
                          page_title=title, is_entry=entry, is_exit=exit_, is_bounce=bounce,
                          session_entry_title=t1, session_second_title=t2))
    out = sessions.session_field_audit(spark.createDataFrame(stored), bucket_seconds=300).collect()
    assert sum(r.n_hits for r in out) == len(rows)
    assert sum(r.is_exit_mismatch for r in out) == flipped["is_exit"]
    assert sum(r.session_second_title_mismatch for r in out) == flipped["session_second_title"]
    assert sum(r.is_entry_mismatch + r.is_bounce_mismatch + r.session_entry_title_mismatch for r in out) == 0
