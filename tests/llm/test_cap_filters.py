"""Embedding groups against brute force on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import cap_filters

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    """Links and components of all pairs, straight from the definition."""
    good = {i: (label, np.array(v, float) / np.linalg.norm(v)) for i, v, label in rows
            if v and label is not None and None not in v and all(map(math.isfinite, v)) and any(v)}
    links = {i: [j for j, (b, y) in good.items() if j != i and a == b and len(x) == len(y) and x @ y >= 0.93]
             for i, (a, x) in good.items()}
    label = {i: i for i, *_ in rows}
    for _ in rows:
        for i, near in links.items():
            label[i] = min([label[i], *(label[j] for j in near)])
    return {i: (len(links.get(i, ())), label[i], label[i] == i) for i, *_ in rows}


def made_up_vectors():
    random = np.random.default_rng(3)
    rows = []
    for _ in range(30):
        base = random.standard_normal(64)
        for _ in range(4):
            rows.append((base + random.standard_normal(64) * 0.08, int(random.integers(3))))
    rows += [rows[0], rows[0], rows[5], (rows[0][0] * 7, rows[0][1])]
    vectors = [(i, np.float32(v).tolist(), label) for i, (v, label) in enumerate(rows, 1)]
    odd = [None, [], [0.0] * 64, [1.0, None] * 32, [math.nan] * 64, [math.inf] + [1.0] * 63, [1.0], [2.0]]
    return vectors + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0][1], None)]


def result(df, **options):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cap_filters.near_groups(df, **options).collect()}


def test_groups_match_brute_force(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("first", F.lit("clash"))
    assert result(df) == brute_force(rows)
    assert result(df.limit(0)) == {}


def test_split_groups_count_every_link_once(spark):
    base = np.random.default_rng(4).standard_normal(64)
    rows = [(i, np.float32(base + np.random.default_rng(i).standard_normal(64) * 0.05).tolist(), 1) for i in range(40)]
    assert result(spark.createDataFrame(rows, SCHEMA), group_rows=7) == brute_force(rows)


def test_stars_stay_whole(spark):
    axes = np.linalg.qr(np.random.default_rng(6).standard_normal((64, 64)))[0]
    rows = []
    for label, place in enumerate((0, 25, 50)):
        star = [0.96 * axes[0] + 0.28 * axis for axis in axes[1:51]]
        star.insert(place, axes[0])
        rows += [(100 * label + i, np.float32(v).tolist(), label) for i, v in enumerate(star)]
    expected = brute_force(rows)
    assert sorted(n for n, *_ in expected.values()) == [1] * 150 + [50] * 3
    assert result(spark.createDataFrame(rows, SCHEMA)) == expected


def test_recall_at_the_threshold():
    random = np.random.default_rng(5)
    x, z = (random.standard_normal((2000, 64)) for _ in range(2))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + math.sqrt(1 - 0.93 ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    passed = [set(zip(*map(np.ndarray.tolist, cap_filters.passed(v)))) for v in (x, y)]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 0.95 * len(x)
