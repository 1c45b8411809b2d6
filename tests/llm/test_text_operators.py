"""Quality rules, line dedup, mixing, tokens, url filters and co-training on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import byte_bpe, co_training, line_dedup, mixing, quality_rules, token_counts, url_filters
from tidepool.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, source string"
ODD = [None, "", " \n\t", "word", "Ünï cödé 中文 😀\x1c\xa0x", "it's <|endoftext|> here", "a  b\n\n\nc   ", "x" * 5000, "a b " * 4000]


def plain_repeated(words, width=8):
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(windows)
    return len({i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(width)})


def test_quality_measurements_and_ablation(spark):
    rnd = random.Random(1)
    texts = ODD + [" ".join(rnd.choices("ab", k=n)) for n in (7, 8, 9, 30, 60)] + ["one two\none two\n\n three#\none two"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    entries = quality_rules.ledger(df)
    for r in entries.collect():
        words = (texts[r.doc_id] or "").encode().split()
        assert (r.n_words, r.n_repeat_words) == (len(words), plain_repeated(words))
    assert entries.where("doc_id = 14").select("n_symbols", "n_dup_lines", "word_chars").first() == (1, 2, 24)
    failed = {r.rule: r.n_failed for r in quality_rules.ablation(entries, 1).collect()}
    assert failed["few_words"] == entries.where("n_words < 20").count()
    assert quality_rules.keep_passing(df.limit(0)).columns == df.columns


def test_boilerplate_lines_go_from_their_site_only(spark):
    rows = [(i, f"menu \nown line {i}\n\nown {i}", "a") for i in range(10)] + [(20, "menu\nother", "b"), (21, None, "a"), (22, "menu", None)]
    df = spark.createDataFrame(rows, DOCS).withColumn("keys", F.lit("clash"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_boilerplate(df, "source", ratio=0.5).collect()}
    assert got[3] == ("own line 3\n\nown 3", 4, 1)
    assert (got[20], got[21], got[22]) == (("menu\nother", 2, 0), (None, 0, 0), ("menu", 1, 0))
    assert line_dedup.drop_boilerplate(df.limit(0), "source").count() == 0


def test_copies_keep_their_lines(spark):
    texts = [f"menu\n{'notice' if i < 5 else 'no notice ' + str(i)}\nown {i}\nmore {i}" for i in range(60)]
    texts += ["first\nsecond\n\nthird"] * 30 + [f"shared\nlines\nof variants\nvariant {i}" for i in range(10)]
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df, "source").collect()}
    assert [got[i] for i in range(60, 100)] == texts[60:]
    assert got[3] == "own 3\nmore 3"
    assert got[7] == "no notice 7\nown 7\nmore 7"


def test_a_short_frame_around_a_long_text_goes(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(80))
    rows = [(i, f"home\nabout\ncontact\n{own(i)}", "a") for i in range(200)] + [(999, None, "a")]
    df = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as _keys", "2 as _kept", "3 as lines", "4 as n_lines")
    got = line_dedup.drop_boilerplate(df, "source")
    assert got.columns == [*df.columns, "n_dropped"]
    assert {r.doc_id: r.text for r in got.collect()} == {i: own(i) for i in range(200)} | {999: None}
    assert [tuple(r)[3:] for r in got.where("doc_id = 3").collect()] == [(1, 2, 3, 4, 3)]


def test_mix_meets_its_targets(spark):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(0, 40), rnd.choice(["a", "a", "a", "b", "c", "", None])) for i in range(900)] + [(None, "w", "a")]
    df = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("clash"))
    mixed = mixing.mix(df).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        key = (r.no_source, r.source)
        taken[key] += r["size"] * r.copies
        target[key], size[key] = r.target, r.source_size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[k] - target[k]) <= 40 and target[k] <= 2 * size[k] for k in target)
    copies = mixing.take(df)
    assert copies.columns == df.columns
    assert copies.count() == sum(r.copies for r in mixed)
    assert mixing.take(df.limit(0)).count() == 0


def test_byte_bpe_round_trip_across_chunks(spark):
    ranks_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], DOCS)
    for r in byte_bpe.decode(byte_bpe.encode(df, ranks_file), ranks_file).collect():
        assert bytes(r.decoded) == (ODD[r.doc_id] or "").encode()
    with open(ranks_file, "rb") as ranks:
        encoding = byte_bpe.encoding(ranks.read())
    for text in filter(None, ODD):
        parts = [i for part in byte_bpe.chunks(text, 3) for i in encoding.encode_ordinary(part)]
        assert parts == encoding.encode_ordinary(text)


def test_prefix_counts_match_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(os.fspath(path))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = [t for t in ODD if t is None or len(t) < 100] + ["'re they'll 123abc  \n x", "<|endof <|endoftext|><|endoftext|>"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    counts = df.select("doc_id", token_counts.prefix_counts(spark, path, F.col("text")).alias("counts"))
    for r in counts.collect():
        text = texts[r.doc_id] or ""
        assert r.counts == [count(text[:i]) for i in range(len(text) + 1)]
    for r in token_counts.with_counts(df, path, limit=5).collect():
        assert (r.n_tokens, r.over_limit) == (count(texts[r.doc_id] or ""), count(texts[r.doc_id] or "") > 5)


def test_url_rules_and_templates(spark):
    urls = {1: "https://WWW.Example.com/en/1?q#f", 2: "http://m.example.com/en/2", 3: "https://a.net/fr/", 4: "https://a.net",
            5: None, 6: "no scheme", 7: "https://x.org/a#b", 8: "https://shop.com/x/y"}
    df = spark.createDataFrame(list(urls.items()), "page_id long, url string").withColumn("shape", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge(df).collect()}
    assert got == {1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/2", "example.com/en/", "block"),
                   3: ("a.net", "/fr/", "net/fr/", "block"), 4: ("a.net", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("x.org", "/a", None, "allow"), 8: ("shop.com", "/x/y", "com/", "allow")}
    many = [(i, f"https://a.net/{'es' if i % 3 else 'pt'}/{i}") for i in range(300)]
    learned = url_filters.judge(spark.createDataFrame(many, "page_id long, url string")).where("rule is null")
    assert {r.verdict for r in learned.collect()} == {"block"}
    assert url_filters.judge(df.limit(0)).count() == 0
    # Where all labelled urls are bad, templates without any are no worse for it.
    bare = [(i, f"https://a.net/es/{i}") for i in range(50)] + [(i, f"https://b.org/shop/{i}") for i in range(100, 150)]
    verdicts = url_filters.judge(spark.createDataFrame(bare, "page_id long, url string"))
    assert {r.host: r.verdict for r in verdicts.collect()} == {"a.net": "block", "b.org": "allow"}


def test_url_verdicts_do_not_depend_on_the_number_of_pages(spark):
    for size in (1, 20):
        urls = [f"https://{host}/{i}" for host, n in (("a.net/es", 25), ("a.net/en", 25), ("b.net/es", 400), ("b.net/pt", 10), ("c.com/x", 400))
                for i in range(n * size)]
        verdicts = url_filters.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
        learned = verdicts.where("rule is null").select("host", "verdict").distinct().collect()
        assert sorted(map(tuple, learned)) == [("a.net", "allow"), ("b.net", "block")]


def test_co_training_separates_held_out_documents(spark):
    rnd = random.Random(3)
    good = lambda: " ".join("".join(rnd.choices("aeiou", k=5)) for _ in range(30))
    bad = lambda: " ".join("".join(rnd.choices("a#|$", k=5)) for _ in range(30))
    rows = [(i, good() if i % 2 else bad(), rnd.choice("xy")) for i in range(600)] + [(None, None, None), (900, "", None)]
    df = spark.createDataFrame(rows, DOCS).withColumn("_label", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(300, None)], "doc_id long, quality int")
    scored = co_training.score_documents(df, labels, metadata=("source",))
    held_out = [r for r in scored.collect() if r.doc_id is not None and 200 <= r.doc_id < 600]
    assert np.mean([r.kept == bool(r.doc_id % 2) for r in held_out]) > 0.98
    assert scored.count() == len(rows)
    assert {r.score for r in co_training.score_documents(df, labels.limit(0), metadata=("source",)).collect()} == {0.5}
    assert co_training.score_documents(df.limit(0), labels, metadata=("source",)).count() == 0


def test_few_labels_suffice_and_all_documents_teach(spark):
    # Made-up texts: every fifth label is good, as a plain hold-out of every fifth one would miss.
    text = lambda i: ("good words here " if i % 5 == 0 else "##|$ #$#| ") * 10 + str(i)
    df = spark.createDataFrame([(i, text(i), "good" if i % 5 == 0 else "bad") for i in range(400)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int")
    scored = co_training.score_documents(df, labels, metadata=("source",), sample=50)
    assert np.mean([r.kept == (r.doc_id % 5 == 0) for r in scored.collect()]) > 0.98
