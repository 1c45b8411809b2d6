"""Mining phrases whose words stand together more often than by chance, by prefix-free parsing.

Texts are parsed into chunks that begin at trigger words, chosen by their hash alone, so a
repeated passage falls into the same chunks everywhere.  A chunk runs on into the first
words of the next one, and a phrase belongs to the chunk it starts in: no phrase is missed
or counted twice.  The distinct chunks and how often each occurs form a dictionary, and
phrases are counted inside it, weighted, however often a passage is repeated.

Most phrases of several words are rare, and a phrase can only be frequent if the shorter ones
inside it are.  So hashes of the phrases of each length are counted first, and only phrases
whose parts are frequent by that count are counted as text.  The frequent hashes travel as a
set of fixed size, which lets some rare phrases through but never stops a frequent one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.hashed_words import Words, hash_set, in_set, mixed, text_slices
from tidepool.llm.suffix_dedup import PrefixHashes
from tidepool.session import written

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase goes if a longer one has this percentage of its occurrences.
ABSORBED = 50
TOP = 2000
#: One word in so many starts a chunk.
TRIGGER = 16
_BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")
_FLUSH = 1 << 18


def parse(text: bytes, max_words: int = MAX_WORDS) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, words joined by one space, each with the number of its own words."""
    for piece in _BREAK.split(text.lower()):
        words = piece.split()
        starts = [i for i in range(1, len(words)) if not zlib.crc32(words[i]) % TRIGGER]
        for start, end in zip([0, *starts], [*starts, len(words)]):
            if end > start:
                yield b" ".join(words[start:end + max_words - 1]), end - start


class Phrases:
    """The phrases of some chunks: where they start, and their hashes, by width."""

    def __init__(self, chunks: list[bytes], own: np.ndarray) -> None:
        self.words = Words(chunks)
        self.own, self.sums = own, PrefixHashes(self.words.hashes)

    def hashes(self, width: int) -> np.ndarray:
        """Hashes of any ``width`` neighbouring words."""
        n = max(len(self.words.hashes) - width + 1, 0)
        return mixed(self.sums.of(slice(0, n), slice(width, width + n)))

    def starts(self, width: int, frequent: dict[int, bytes]) -> np.ndarray:
        """The first words of the chunks' own phrases, without those that have a rare part."""
        text = self.words.text
        n = max(len(text) - width + 1, 0)
        good = (text[:n] == text[width - 1:]) & (np.arange(n) - self.words.first[text[:n]] < self.own[text[:n]])
        if width in frequent:
            good &= in_set(frequent[width], self.hashes(width))
        if width - 1 in frequent:
            part = in_set(frequent[width - 1], self.hashes(width - 1))
            good &= part[:n] & part[1:n + 1]
        return np.flatnonzero(good)


def _chunk_rows(max_words: int):
    def counted(held: Counter) -> pa.RecordBatch:
        langs, chunks, own = zip(*held)
        return pa.record_batch([pa.array(langs, pa.string()), pa.array(chunks, pa.string()), pa.array(own, pa.int32()), pa.array(held.values(), pa.int64())],
                               ["lang", "chunk", "own", "n"])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.update((lang, *chunk) for chunk in parse((text.as_py() or "").encode(), max_words))
                if len(held) >= _FLUSH:
                    yield counted(held)
                    held.clear()
        if held:
            yield counted(held)

    return rows


def _phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for batch, chunks in text_slices(batches, "chunk"):
        yield batch, Phrases(chunks, batch["own"].to_numpy())


def _hash_rows(width: int, frequent: Broadcast):
    """Hashes of phrases and how often they occur, summed over a slice of the chunks."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _phrases(batches):
            starts = found.starts(width, frequent.value)
            hashes, place = np.unique(found.hashes(width)[starts], return_inverse=True)
            n = np.zeros(len(hashes), np.int64)
            np.add.at(n, place, batch["n"].to_numpy()[found.words.text[starts]])
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    return rows


def _texts_of(words: Words) -> pa.Array:
    """All words as texts, the space after each included; nothing is copied."""
    offsets = np.r_[words.starts, len(words.data)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(words.data)])


def _summed(tables: list[pa.Table]) -> pa.Table:
    """One row per phrase of some tables of counts."""
    sums = pa.concat_tables(tables).group_by(["lang", "phrase", "width"], use_threads=False).aggregate([("n", "sum")])
    return sums.select(["lang", "phrase", "width", "n_sum"]).rename_columns(["lang", "phrase", "width", "n"])


def _phrase_rows(max_words: int, frequent: Broadcast):
    def finished(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        sums = _summed(held)
        yield from sums.set_column(1, "phrase", pc.utf8_rtrim(sums["phrase"], " ")).to_batches()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch, found in _phrases(batches):
            texts = _texts_of(found.words)
            for width in range(1, max_words + 1):
                starts = found.starts(width, frequent.value)
                chunk = pa.array(found.words.text[starts])
                phrases = pc.binary_join_element_wise(*[texts.take(pa.array(starts + k)) for k in range(width)], "")
                held.append(_summed([pa.table({"lang": batch["lang"].take(chunk), "phrase": phrases, "n": batch["n"].take(chunk),
                                               "width": pa.array(np.full(len(starts), width, np.int32))})]))
            if sum(map(len, held)) >= 4 * _FLUSH:
                yield from finished(held)
                held = []
        if held:
            yield from finished(held)

    return rows


def dictionary(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = MAX_WORDS) -> DataFrame:
    """Distinct chunks: ``lang`` (``und`` for null), ``chunk``, its ``own`` words and occurrences ``n``."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    chunks = texts.mapInArrow(_chunk_rows(max_words), "lang string, chunk string, own int, n long")
    return chunks.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n"))


def frequent_phrases(chunks: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times: ``lang, phrase, width, f``."""
    context = chunks.sparkSession.sparkContext
    frequent: dict[int, bytes] = {}
    for width in range(2, max_words):
        hashes = chunks.mapInArrow(_hash_rows(width, context.broadcast(frequent)), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        frequent = frequent | {width: hash_set(hashes.where(F.col("n") >= min_count).select("hash"))}
    rows = chunks.mapInArrow(_phrase_rows(max_words, context.broadcast(frequent)), "lang string, phrase string, width int, n long")
    return written(rows.groupBy("lang", "phrase", "width").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count))


def part(first: str, n: str) -> F.Column:
    """``n`` words of column ``words`` from the ``first``-th on, as a phrase."""
    return F.expr(f"array_join(slice(words, {first}, {n}), ' ')")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words with ``a``, ``l``, ``r`` and ``score`` of their lowest-scoring cut.

    The score is a million times ``a`` squared over ``l`` times ``r``, rounded down, where ``a``
    is the phrase's count and ``l`` and ``r`` are those of its two parts.
    """
    cuts = (counts.where("width > 1").withColumn("words", F.split("phrase", " "))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1)))
            .select("lang", "phrase", "width", F.col("f").alias("a"), "k", part("1", "k").alias("left"), part("k + 1", "width - k").alias("right")))
    known = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    whole = lambda column: f"cast({column} as decimal(19, 0))"
    score = F.expr(f"(1000000 * {whole('a')} * {whole('a')}) div ({whole('l')} * {whole('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
            .groupBy("lang", "phrase", "width", "a").agg(lowest).select("lang", "phrase", "width", "a", "cut.l", "cut.r", "cut.score"))


def absorbed(counts: DataFrame, share: int = ABSORBED) -> DataFrame:
    """``lang, phrase`` of those that stand inside a longer one ``share`` percent of the time or more."""
    inner = (counts.where("width > 2").withColumn("words", F.split("phrase", " "))
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("width") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("width") - F.col("size") + 1)))
             .groupBy("lang", part("at", "size").alias("phrase")).agg(F.max("f").alias("longer")))
    return inner.join(counts, ["lang", "phrase"]).where(100 * F.col("longer") >= share * F.col("f")).select("lang", "phrase")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, share: int = ABSORBED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``n`` counts all words of the language.  A-Z are lower-cased; phrases don't cross
    punctuation or line ends.  Null texts have no words, rows without a language count as
    ``und``, and repeated rows count each.
    """
    chunks = written(dictionary(docs, lang_col, text_col, max_words))
    counts = frequent_phrases(chunks, max_words, min_count)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored(counts).join(absorbed(counts, share), ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
