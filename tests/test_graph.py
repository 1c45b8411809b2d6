"""PageRank and connected components against plain Python on made-up graphs."""

from __future__ import annotations

import random

import numpy as np

from tidepool.operators import graph


def numpy_page_rank(edges, damping=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, wgt in edges:
        m[ix[d], ix[s]] += wgt
    out = m.sum(axis=0)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = x[out == 0].sum()
        contrib = m[:, out > 0] @ (x[out > 0] / out[out > 0])
        x = (1 - damping) / n + damping * (contrib + dangling / n)
    return dict(zip(nodes, x))


def test_page_rank_matches_power_iteration(spark):
    rnd = random.Random(3)
    pages = [f"/p{i}" for i in range(30)]
    edges = {}
    for _ in range(90):
        s, d = rnd.choice(pages[:25]), rnd.choice(pages)
        edges[(s, d)] = edges.get((s, d), 0) + rnd.randint(1, 5)
    rows = [(s, d, wgt) for (s, d), wgt in edges.items()]
    expected = numpy_page_rank(rows)
    df = spark.createDataFrame(rows, "src string, dst string, weight bigint")
    got = {r.url: r.rank for r in graph.page_rank(df).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in expected.items():
        assert abs(got[k] - v) / v < 1e-3


def test_components_match_union_find(spark):
    rnd = random.Random(4)
    visitors = [f"v{i:02d}" for i in range(40)]
    links = [(v, rnd.choice([None, None, "u1", "u2", "u3", "u4", f"solo{i}"])) for i, v in enumerate(visitors)]
    links += [("v05", "u2"), ("v07", "u3"), ("v31", "u1"), ("v31", "u4"), ("v02", None)]
    parent = {v: v for v, _ in links}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_user = {}
    for v, u in links:
        if u is not None:
            if u in by_user:
                a, b = find(v), find(by_user[u])
                parent[max(a, b)] = min(a, b)
            else:
                by_user[u] = v
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    expected = {v: (min(members), len(members)) for members in comps.values() for v in members}
    df = spark.createDataFrame(links, "visitor_id string, user_id string")
    got = {r.visitor_id: (r.label, r.size) for r in
           graph.connected_components(df, "visitor_id", "user_id").collect()}
    assert got == expected


def test_long_chain_is_one_component(spark):
    chain = [(f"v{i:03d}", f"u{j}") for i in range(300) for j in (i, i + 1)]
    df = spark.createDataFrame(chain, "visitor_id string, user_id string")
    got = graph.connected_components(df, "visitor_id", "user_id").collect()
    assert {(r.label, r.size) for r in got} == {("v000", 300)}
    assert len(got) == 300


def test_smallest_reachable_ignores_self_links_and_nulls(spark):
    df = spark.createDataFrame([(3, 2), (2, 9), (5, 5), (None, 4), (7, None), (8, 6), (6, 8)], "a int, b int")
    got = {(r.node, r.label) for r in graph.smallest_reachable(df).collect()}
    assert got == {(2, 2), (3, 2), (9, 2), (6, 6), (8, 6)}
