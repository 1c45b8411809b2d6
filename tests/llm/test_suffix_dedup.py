"""Removal of repeated passages against brute force over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import suffix_dedup

SCHEMA = "doc_id long, text string"


def brute_force(rows, length=200):
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(x[s:s + length] for x in raw.values() for s in range(len(x) - length + 1))
    out = {}
    for i, x in raw.items():
        gone = np.zeros(len(x) + 2, bool)
        for s in range(len(x) - length + 1):
            if seen[x[s:s + length]] > 1:
                gone[s + 1:s + length + 1] = True
        out[i] = (len(x), bytes(b for b, g in zip(x, gone[1:]) if not g), int((gone[1:] & ~gone[:-1]).sum()))
    return out


def made_up_texts():
    rnd = random.Random(8)
    text = lambda n: "".join(rnd.choices("abcdé fgh", k=n))
    shared = [text(n) for n in (170, 199, 200, 201, 260, 700, 1500)]
    rows = [text(rnd.randint(0, 300)) + rnd.choice(shared) + text(rnd.randint(0, 200)) + rnd.choice(shared) + text(rnd.randint(0, 90))
            for _ in range(60)]
    base = text(3000)
    for _ in range(8):
        copy = list(base)
        for _ in range(rnd.randint(0, 12)):
            copy[rnd.randrange(len(copy))] = "X"
        rows.append("".join(copy))
    rows += [None, "", "a" * 700, "ab" * 150, base, base, text(150), rows[0], text(400) * 2]
    return list(enumerate(rows))


def result(df, **options):
    return {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in suffix_dedup.remove_repeats(df, **options).collect()}


def test_removal_matches_brute_force(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("text_key", F.lit("clash"))
    want = brute_force(rows)
    assert result(df) == want
    assert result(df, group_rows=5) == want
    assert result(df.limit(0)) == {}


def test_long_texts_are_cut_into_chunks(spark, monkeypatch):
    rows = made_up_texts()
    want = [x for _, t in rows for x in suffix_dedup.segments((t or "").encode())]
    monkeypatch.setattr(suffix_dedup, "_CHUNK", 500)
    got = [x for _, t in rows for x in suffix_dedup.segments((t or "").encode())]
    assert len(got) > len(want)
    passages = lambda found: sum(int((last - first + 1).sum()) for _, _, first, last, _ in found)
    assert passages(got) == passages(want)


def test_suffixes_are_sorted():
    rnd = np.random.default_rng(2)
    data = rnd.integers(97, 99, 3000).astype(np.uint8)
    at, group = rnd.permutation(2900)[:1500], np.sort(rnd.integers(0, 9, 1500))
    got = suffix_dedup.SuffixSort(data, 60).sort(at, group)
    for g in range(9):
        mine = [data[a:a + 60].tobytes() for a in got[group == g]]
        assert mine == sorted(data[a:a + 60].tobytes() for a in at[group == g])
