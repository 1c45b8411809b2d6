"""Removal of copied passages against a plain search of all windows."""

from __future__ import annotations

import random

from tidepool.llm import relative_lz

WINDOW = 5


def plain(rows, window=WINDOW):
    """Kept words by id: those outside windows that a smaller id has."""
    first = {}
    for id_, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, id_), id_)
    kept = {}
    for id_, text in rows:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < id_ for k in range(window)}
        kept[id_] = " ".join(word for i, word in enumerate(words) if i not in gone)
    return kept


def made_rows():
    """Random texts that share passages, few words each so that phrases recur by chance too."""
    rnd = random.Random(5)
    passages = [rnd.choices("abcdefgh", k=rnd.randint(3, 40)) for _ in range(12)]
    rows = [(i, " ".join(sum((rnd.choice(passages) if rnd.random() < 0.5 else rnd.choices("abcdefghxyz", k=rnd.randint(1, 9))
                              for _ in range(rnd.randint(0, 6))), []))) for i in range(300)]
    copies = [(i, rows[7][1] + " end") for i in range(300, 340)]
    odd = ["", None, "a", "a b c d e", "a b\tc\n\nd  e", "é 中 b c d e", "x " * 3000, "x " * 4]
    return rows + copies + list(enumerate(odd, 400))


def test_kept_words_match_a_plain_search(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id long, text string, anchor int, first int")
    got = relative_lz.remove_copied(docs, window=WINDOW, phrase=2).collect()
    expected = plain(rows)
    assert {r.doc_id: r.kept for r in got} == expected
    assert len(got) == len(rows)
    words = {i: (t or "").split() for i, t in rows}
    for r in got:
        assert r.n_words - r.n_removed == len(r.kept.split()) and r.n_words == len(words[r.doc_id])
        for f in r.factors:
            assert f.end - f.start >= WINDOW and f.source < r.doc_id
            assert words[r.doc_id][f.start:f.end] == words[f.source][f.source_start:f.source_start + f.end - f.start]


def test_a_long_copy_is_one_factor(spark):
    text = " ".join(f"w{i}" for i in range(500))
    docs = spark.createDataFrame([(1, "before " + text), (2, text + " after"), (3, "new words here " + text)], "doc_id long, text string")
    got = {r.doc_id: r for r in relative_lz.remove_copied(docs).collect()}
    assert (got[1].factors, got[2].kept, got[3].kept) == ([], "after", "new words here")
    assert [tuple(f) for f in got[2].factors] == [(0, 500, 1, 1)]


def test_rows_under_one_id_and_without_one(spark):
    text = " ".join("abcdefghijklmnop")
    rows = [(1, text), (1, text), (1, text + " q"), (None, text), (2, text)]
    got = relative_lz.remove_copied(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.n_removed) for r in got.collect()) == [("1", 0), ("1", 0), ("1", 0), ("2", 16), ("None", 0)]
    assert relative_lz.remove_copied(got.selectExpr("doc_id", "kept text").limit(0)).count() == 0


def test_slices_of_texts_do_not_change_the_windows(monkeypatch):
    texts = [t.encode() for _, t in made_rows() if t]
    cover = lambda b: {(t, i) for t, first, last in zip(b.text, b.first, b.last) for i in range(first, last + 1)}
    whole = cover(relative_lz.Blocks(texts, WINDOW, 2))
    monkeypatch.setattr(relative_lz, "_PLACE_BITS", 12)
    assert cover(relative_lz.Blocks(texts, WINDOW, 2)) == whole
