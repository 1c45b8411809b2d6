"""Collocations against plain counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidepool.llm import collocations

SETTINGS = {"min_count": 3, "top": 40}


def plain(rows, max_words=3, min_count=3, share=50, top=40):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for width in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in found.items():
            if any(100 * b >= share * a for q, b in found.items() if inside(p, q)):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_rows():
    rnd = random.Random(4)
    word = lambda: rnd.choice(["a", "B", "c", "dé", "É", "f\xa0g", "中", "h", "i", "j"]) + rnd.choice(["", "", "1"])
    text = lambda: "".join(word() + rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(rnd.randint(0, 60)))
    rows = [(rnd.choice(["en", "de", None]), text()) for _ in range(120)]
    return rows + [rows[5]] * 30 + [("en", None), ("fr", "one"), ("xx", "same same " * 500), (None, "und")]


def test_phrases_match_plain_counts(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "lang string, text string, n int, f int")
    got = collocations.collocations(docs, **SETTINGS)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_longer_phrases(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, max_words=4, **SETTINGS).collect())) == plain(rows, max_words=4)


def test_every_phrase_is_in_one_chunk():
    for _, text in made_rows():
        chunks = list(collocations.parse((text or "").encode()))
        found = collocations.Phrases([chunk for chunk, _ in chunks], np.array([own for _, own in chunks], int))
        starts = found.starts(3, {})
        inside = Counter(found.words.data[a:b] for a, b in zip(found.words.starts[starts], found.words.ends[starts + 2]))
        words = [piece.split() for piece in re.split(b"[.,;:!?\x0A-\x0D]", (text or "").encode().lower())]
        assert inside == Counter(b" ".join(w[i:i + 3]) for w in words for i in range(len(w) - 2))


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_000_001
    counts = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 7), ("en", "b", 1, big + 11)], "lang string, phrase string, width int, f long")
    assert collocations.scored(counts).first().score == 1_000_000 * big * big // ((big + 7) * (big + 11))
