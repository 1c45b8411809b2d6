"""SimHash fingerprints and their groups against brute force over made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import simhash


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, most):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints(spark):
    odd = [None, "", " \n\t", "one", "One TWO three", "a b c d", "É é x y z Q", "w " * 3000, "a b c d e f A B C D E F"]
    rows = list(enumerate(odd))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in simhash.near_groups(df).collect()}
    assert got == {i: f"{plain_fingerprint(t):016x}" for i, t in rows}
    assert df.select((F.conv(F.hex(simhash.fingerprints(F.col("text"))), 16, 10)).alias("n")).count() == len(odd)


def test_index_finds_every_group():
    rnd = random.Random(5)
    bases = [rnd.getrandbits(64) for _ in range(20)]
    prints = sorted({b ^ sum(1 << k for k in rnd.sample(range(64), rnd.randint(0, 7))) for b in bases for _ in range(12)})
    rnd.shuffle(prints)
    want = plain_components(range(len(prints)), prints, 4)
    got = simhash.GrayIndex(np.zeros(len(prints), np.int64), np.array(prints, np.uint64)).link(4)
    assert got.tolist() == [want[i] for i in range(len(prints))]


def test_groups_match_brute_force_also_when_keys_are_split(spark):
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(12):
        base = rnd.choices(words, k=150)
        for _ in range(5):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", texts[0], texts[0]]
    rows = list(enumerate(texts, 10))
    want = plain_components([i for i, _ in rows], [plain_fingerprint(t) for _, t in rows], 4)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash"))
    got = {r.doc_id: r.component_id for r in simhash.near_groups(df).collect()}
    assert got == want
    prints = df.select(F.col("doc_id").alias("id"), simhash.fingerprints(F.col("text")).alias("print"))
    links = simhash.near_links(prints.groupBy("print").agg(F.min("id").alias("id")), group_rows=3)
    found = {r.node: r.label for r in simhash.smallest_reachable(links).collect()}
    firsts = {r.id for r in prints.groupBy("print").agg(F.min("id").alias("id")).collect()}
    assert {i: found.get(i, i) for i in firsts} == {i: want[i] for i in firsts}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (7, None), (8, ""), (None, "x"), (None, "x"), (9, "other words")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_id", F.lit(1))
    kept = simhash.keep_first(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2, 7, 9]
    assert simhash.keep_first(df.limit(0)).count() == 0
