"""Removing passages that an earlier document already has, by relative Lempel-Ziv parsing.

Every document is factored against all documents with a smaller id: a factor copies a run
of words from one of them.  Factors of at least ``window`` words are duplicates.

The documents to copy from form one index, cut into blocks where the content says so: each
window of words is anchored at the phrase with the smallest hash inside it, and the
neighbouring windows with one anchor make a block.  Equal passages are thus cut alike
wherever they stand, and documents meet in the index only where they share an anchor.

- A block that an earlier document has as a whole is copied from there, and blocks that
  follow each other in both documents join to one factor.
- Around the ends of a factor, blocks differ although single windows may be equal.  These
  are looked up one by one.

Counts and minima per block are all that is gathered by key, so no frequent phrase and no
group of copies has to fit into one task.  Blocks whose anchor no other document has are
left out early, by a set of fixed size; where it fills up, more blocks travel, none is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from tidepool.llm.hashed_words import Words, hash_set, in_set, mixed, text_slices
from tidepool.llm.suffix_dedup import PrefixHashes, sliding_minimum
from tidepool.session import written

WINDOW = 13
PHRASE = 6
_PLACE_BITS = 22


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every ``width`` neighbouring values; the low bits don't count."""
    places, low = [], np.uint64((1 << _PLACE_BITS) - 1)
    step = (1 << _PLACE_BITS) - width
    for at in range(0, len(values) - width + 1, step):
        part = values[at:at + step + width - 1]
        least = sliding_minimum((part & ~low) | np.arange(len(part), dtype=np.uint64), width)
        places.append((least & low).astype(np.int64) + at)
    return np.concatenate(places)


class Blocks:
    """The blocks of some texts: text, first and last window, hashes of anchor and content."""

    def __init__(self, texts: list[bytes], window: int, phrase: int) -> None:
        words = Words(texts)
        self.window, self.sums, self.start = window, PrefixHashes(words.hashes), words.first
        self.text = self.first = self.last = np.zeros(0, np.int64)
        self.anchor = self.first.view(np.uint64)
        n = len(words.hashes) - phrase + 1
        if len(words.hashes) < window:
            return
        phrases = mixed(self.sums.of(slice(0, n), slice(phrase, phrase + n)))
        at = smallest(phrases, window - phrase + 1)
        whole = words.text[:len(at)] == words.text[window - 1:]
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])])
        last = np.r_[first[1:] - 1, len(at) - 1]
        self.first, self.last = first[whole[first]], last[whole[first]]
        self.text, self.anchor = words.text[self.first], phrases[at[self.first]]

    def keep(self, wanted: np.ndarray) -> None:
        """Forget all blocks but the ``wanted`` ones."""
        self.text, self.first, self.last, self.anchor = (c[wanted] for c in (self.text, self.first, self.last, self.anchor))

    def content(self) -> np.ndarray:
        """Hashes of the words of each block, from its first window to the end of its last."""
        return mixed(self.sums.of(self.first, self.last + self.window))

    def single(self) -> None:
        """Part all blocks into single windows."""
        sizes = self.last - self.first + 1
        block = np.repeat(np.arange(len(sizes)), sizes)
        at = self.first[block] + np.arange(len(block)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.text, self.anchor, self.first, self.last = self.text[block], self.anchor[block], at, at


def _anchor_rows(window: int, phrase: int):
    """The anchors of every text, each once."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            blocks = Blocks(texts, window, phrase)
            order = np.lexsort((blocks.anchor, blocks.text))
            text, anchor = blocks.text[order], blocks.anchor[order]
            new = np.r_[True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])][:len(text)]
            yield pa.record_batch([pa.array(anchor[new].view(np.int64))], ["anchor"])

    return rows


def _block_rows(window: int, phrase: int, shared: Broadcast, edges: Broadcast | None = None):
    """The blocks of every text whose anchor is in a set, or the single windows of its ``edges``."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            blocks = Blocks(texts, window, phrase)
            blocks.keep(in_set(shared.value, blocks.anchor))
            if edges:
                owner = batch["key"].to_numpy().view(np.uint64)[blocks.text]
                blocks.keep(in_set(edges.value, owner ^ blocks.content()))
                blocks.single()
            start, text = blocks.start[blocks.text], pa.array(blocks.text)
            yield pa.record_batch([batch["id"].take(text), batch["key"].take(text), pa.array(blocks.anchor.view(np.int64)), pa.array(blocks.content().view(np.int64)),
                                   pa.array((blocks.first - start).astype(np.int32)), pa.array((blocks.last - start).astype(np.int32))],
                                  ["id", "key", "anchor", "content", "first", "last"])

    return rows


def _copied(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``source``, the first place in the smallest document that has the same content."""
    source = blocks.groupBy("anchor", "content").agg(F.min(F.struct("id", "first")).alias("source"))
    return blocks.join(source, ["anchor", "content"])


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Blocks and windows that occur in a document with a smaller id as well.

    One row each: ``id``, ``key`` (a hash of id and text), ``first`` and ``last`` window, and
    ``source``, the ``id`` and ``first`` window of the smallest document that has them.
    """
    context, texts = docs.sparkSession.sparkContext, _texts(docs, id_col, text_col).where("id is not null")
    columns = f"id {texts.schema['id'].dataType.simpleString()}, key long, anchor long, content long, first int, last int"
    anchors = texts.mapInArrow(_anchor_rows(window, phrase), "anchor long").groupBy("anchor").count()
    shared = context.broadcast(hash_set(anchors.where("count > 1").select("anchor")))
    placed = written(_copied(written(texts.mapInArrow(_block_rows(window, phrase, shared), columns))))
    # A block that no smaller document has may still hold windows that one has, if blocks around its anchor differ.
    differing = placed.groupBy("anchor").agg(F.min("content").alias("_low"), F.max("content").alias("_high")).where("_low < _high")
    edges = placed.where("source.id = id").join(differing, "anchor", "left_semi").select(F.col("key").bitwiseXOR(F.col("content")))
    windows = written(texts.mapInArrow(_block_rows(window, phrase, shared, context.broadcast(hash_set(edges))), columns))
    return placed.union(_copied(windows).select(placed.columns)).where("source.id < id").select("id", "key", "first", "last", "source")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))


def factors(copied: list[dict], window: int) -> list[tuple[int, int, object, int]]:
    """Factors from copied blocks: first word, end, and the document and word they copy from.

    Greedy from left to right: a factor goes on for as long as its source does, and gives way
    only to a copy that reaches further.
    """
    out: list[tuple[int, int, object, int]] = []
    for c in sorted(copied, key=lambda c: (c["first"], -c["last"])):
        start, end, (source, place) = c["first"], c["last"] + window, c["source"].values()
        if out:
            before = out[-1]
            if end <= before[1]:
                continue
            if start <= before[1] and source == before[2] and place - start == before[3] - before[0]:
                out[-1] = before[0], end, source, before[3]
                continue
        out.append((start, end, source, place))
    return out


def _parsed(window: int, id_type: DataType):
    factor = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                         StructField("source", id_type), StructField("source_start", IntegerType())])

    @F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                             StructField("kept", StringType()), StructField("factors", ArrayType(factor))]))
    def parsed(texts: pa.Array, copied: pa.Array) -> pa.Array:
        n_words, n_removed, kept, parses = [], [], [], []
        for text, found in zip(texts, copied):
            words, left, at = (text.as_py() or "").encode().split(), [], 0
            parse = factors(found.as_py() or [], window)
            for start, end, _, _ in parse:
                left += words[at:start]
                at = end
            left += words[at:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
            parses.append([dict(zip(("start", "end", "source", "source_start"), f)) for f in parse])
        source = copied.type.value_type.field("source").type.field("id").type
        kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "source": source, "source_start": pa.int32()}))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()),
                                           pa.array(parses, kind)], ["n_words", "n_removed", "kept", "factors"])

    return parsed


def remove_copied(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, the words ``kept`` and the ``factors``.

    Every word within ``window`` words that a document with a smaller id has too goes; the
    kept ones are joined by one space.  Null texts have no words.  Rows that share an id are
    one document and don't take words from each other.  Rows without an id keep all words.
    """
    found = written(copies(docs, id_col, text_col, window, phrase)
                    .groupBy("id", "key").agg(F.collect_list(F.struct("first", "last", "source")).alias("copied")))
    texts = _texts(docs, id_col, text_col)
    cut = texts.join(found, ["id", "key"], "left")
    return cut.select(F.col("id").alias(id_col), _parsed(window, texts.schema["id"].dataType)("text", "copied").alias("cut")).select(id_col, "cut.*")
