"""Windowed hit counts of a stream against a plain count of the same messages."""

from __future__ import annotations

from collections import Counter

from tests.conftest import data_root
from tidepool.plans import streams, topics


def test_every_closed_window_counts_each_message_once(spark):
    folder = str(data_root() / "sf0.01")
    timed = topics.avro_decode_framed(spark, folder).where("server_time IS NOT NULL")
    hits = timed.selectExpr(
        "unix_micros(server_time) div 600000000 AS slot", "event_type").collect()
    want = Counter((r.slot, r.event_type) for r in hits)
    got = {(r.slot, r.event_type): r.n_hits for r in streams.windowed_hit_counts_watermark(spark, folder)
           .selectExpr("unix_micros(window_start) div 600000000 AS slot", "event_type", "n_hits").collect()}
    assert got == {k: n for k, n in want.items() if k in got}
    still_open = {slot for slot, _ in want.keys() - got.keys()}
    assert got and min(still_open) > max(slot for slot, _ in got)
