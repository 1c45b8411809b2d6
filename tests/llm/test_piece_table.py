"""Fill-in-the-middle texts: arrangement, exact restoration, digests."""

from __future__ import annotations

import hashlib

from tidepool.llm import piece_table

TEXTS = [None, "", "x", "plain words\nand lines", "Ünï 中文 😀 é", "has <P> inside", "ends with <", "P> starts", "<" * 50, "ab" * 5000]


def rearranged(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as form", "3 as output")
    return piece_table.rearrange(docs)


def test_documents_come_back_exactly(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(400)] + [(None, "no id"), (3, TEXTS[3])]
    made = rearranged(spark, rows).withColumns({
        "again": piece_table.restored_text("output", "form"), "again_sha": piece_table.restored_digest("output", "form"),
        "output_sha": piece_table.output_digest("text", "form", "prefix_chars", "middle_chars")}).collect()
    assert len(made) == len(rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in made:
        text = TEXTS[r.doc_id % len(TEXTS)] or "" if r.doc_id is not None else "no id"
        assert (r.n, r.again, r.again_sha, r.output_sha) == (len(text), text, sha(text), sha(r.output))
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    forms = {form: [r.doc_id for r in made if r.form == form] for form in ("plain", "psm", "spm")}
    assert all(forms.values()) and {r.form for r in made if not r.n or "<P>" in r.text or r.doc_id is None} == {"plain"}


def test_shares_of_the_forms(spark):
    n = dict(rearranged(spark, [(i, "some text") for i in range(5000)]).groupBy("form").count().collect())
    assert abs(n["plain"] / 5000 - 0.10) < 0.02 and abs(n["spm"] / (n["spm"] + n["psm"]) - 0.20) < 0.03
    assert rearranged(spark, [(1, "a")]).limit(0).count() == 0
