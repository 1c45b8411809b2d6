"""Removing passages that occur more than once in a corpus, by hash-compared suffix sorting.

A passage is any string of ``length`` bytes.  Sorting every suffix of a corpus would move
each byte many times, so suffixes are first dealt out by an anchor: the 32 bytes with the
smallest hash inside the passage.  Equal passages have equal anchors at equal places.
Neighbouring passages with one anchor form a segment.

- Segments that occur twice as a whole are repeated throughout; hashes of 128 bits tell.
- Where segments share the anchor but not all of the rest, their texts are compared: a
  merge sort orders the suffixes, each comparison finding the common extension by binary
  search over prefix polynomial hashes.  Equal neighbours are verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidepool.llm.scale import GROUP_ROWS, dealt_by_key, whole_groups
from tidepool.session import written

LENGTH = 200
ANCHOR = 32
#: Passages whose anchors lie within so many places of each other are compared in one task.
BAND = 43
_CHUNK = 1 << 22
_INDEX_BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of some bytes; any substring's hash follows from two."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=self.sums[1:])
        self.shift = powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the substrings from ``start`` to ``end``."""
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    rows = -(-len(values) // width)
    blocks = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a text: hashes of anchor and content, first and last passage, anchor's place."""
    for at in range(0, len(text) - length + 1, _CHUNK):
        part = text[at:at + _CHUNK + length - 1]
        n = len(part) - ANCHOR + 1
        hashes = PrefixHashes(np.frombuffer(part, np.uint8)).of(slice(0, n), slice(ANCHOR, ANCHOR + n))
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _BASE
        low = np.uint64((1 << _INDEX_BITS) - 1)
        places = sliding_minimum((hashes & ~low) | np.arange(n, dtype=np.uint64), length - ANCHOR + 1) & low
        first = np.r_[0, np.flatnonzero(places[1:] != places[:-1]) + 1]
        last = np.r_[first[1:] - 1, len(places) - 1]
        anchor = places[first].astype(np.int64)
        content = np.array([xxhash.xxh3_64_intdigest(part[a:b + length], c - a)
                            for a, b, c in zip(first.tolist(), last.tolist(), anchor.tolist())], np.uint64)
        yield hashes[anchor].view(np.int64), content.view(np.int64), first + at, last + at, anchor + at


def _segment_rows(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
                for columns in segments(text.as_py().encode(), length):
                    yield pa.record_batch([pa.array(np.full(len(columns[0]), text_key)), *map(pa.array, columns)],
                                          ["text_key", "gram", "content", "first", "last", "anchor"])

    return rows


def _band_rows(length: int):
    """Cut wanted segments into bands: passages that all hold one long string around the anchor."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text_key, text, wanted in zip(*(batch[c].to_pylist() for c in ("text_key", "text", "wanted"))):
                raw = text.encode()
                for seg in wanted:
                    first, last, anchor = seg["first"], seg["last"], seg["anchor"]
                    for band in range((anchor - last) // BAND, (anchor - first) // BAND + 1):
                        a, b = max(first, anchor - band * BAND - BAND + 1), min(last, anchor - band * BAND)
                        core = raw[anchor - band * BAND:anchor - band * BAND - BAND + 1 + length]
                        key = np.uint64(xxhash.xxh3_64_intdigest(core, band)).astype(np.int64).item()
                        out.append((key, text_key, a, anchor - a, seg["alone"], raw[a:b + length]))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["key", "text_key", "start", "offset", "alone", "bytes"])

    return rows


class SuffixSort:
    """Suffixes of some bytes, up to ``length`` bytes each, ordered within groups."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length, self.hashes = data, length, PrefixHashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts before that at ``b``; ties as ``or_equal`` says."""
        common = self.common(a, b)
        end = np.minimum(common, self.length - 1)
        return np.where(common == self.length, or_equal, self.data[a + end] < self.data[b + end])

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``at`` with each group's suffixes in order; groups are runs and keep their place."""
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(at)])
        start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        at, width = at.copy(), 1
        while width < sizes.max(initial=0):
            moving = np.flatnonzero(size > width)
            place = moving - start[moving]
            run = place // width
            limit = start[moving] + size[moving]
            begin = np.minimum(start[moving] + (run ^ 1) * width, limit)
            low, high = begin.copy(), np.minimum(begin + width, limit)
            from_right = run % 2 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                # An equal suffix of the left run goes first.
                smaller = self.before(at[middle], at[moving[open_]], from_right[open_])
                low[open_] = np.where(smaller, middle + 1, low[open_])
                high[open_] = np.where(smaller, high[open_], middle)
            merged = start[moving] + run // 2 * 2 * width + place % width + low - begin
            at[merged] = at[moving]
            width *= 2
        return at

    def repeated(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes that equal another one of their group over the whole length, verified."""
        ordered = self.sort(at, group)
        near = np.flatnonzero(group[1:] == group[:-1])
        near = near[self.common(ordered[near], ordered[near + 1]) == self.length]
        passages = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        found = [part[(passages[ordered[part]] == passages[ordered[part + 1]]).all(axis=1)]
                 for part in np.array_split(near, len(near) // 100_000 + 1)]
        same = np.concatenate(found)
        return np.unique(ordered[np.r_[same, same + 1]])


def _repeated_rows(length: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1 << 14):
            key = table["key"].to_numpy()
            table = table.filter(pa.array(~(np.r_[True, key[1:] != key[:-1]] & np.r_[key[1:] != key[:-1], True])))
            if not len(table):
                continue
            parts = table["bytes"].to_pylist()
            ends = np.cumsum([len(part) for part in parts])
            n = np.diff(np.r_[0, ends]) - length + 1
            row = np.repeat(np.arange(len(table)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = np.r_[0, ends[:-1]][row] + step
            key, offset = np.unique(table["key"].to_numpy(), return_inverse=True)[1][row], table["offset"].to_numpy()[row] - step
            order = np.lexsort((offset, key))
            group = (key * (length + 1) + offset)[order]
            found = SuffixSort(np.frombuffer(b"".join(parts), np.uint8), length).repeated(at[order], group)
            row = np.searchsorted(ends, found, side="right")
            start = found - np.r_[0, ends[:-1]][row] + table["start"].to_numpy()[row]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][:len(row)])
            last = np.r_[new[1:] - 1, len(row) - 1][:len(new)]
            alone = table["alone"].to_numpy()[row[new]]
            yield pa.record_batch([pa.array(table["text_key"].to_numpy()[row[new]][alone]), pa.array(start[new][alone]),
                                   pa.array(start[last][alone] + length)], ["text_key", "start", "end"])

    return rows


def repeated_spans(docs: DataFrame, text_col: str = "text", length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Spans of bytes, ``start`` to ``end``, that repeated passages cover, per ``text_key``.

    The key of a text is its 64-bit hash, so equal texts share their spans.  Spans overlap.
    """
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    found = written(texts.mapInArrow(_segment_rows(length), "text_key long, gram long, content long, first long, last long, anchor long"))
    grams = written(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
                    .where("n > 1").select("gram", "mixed"))
    shared = written(found.join(grams, "gram"))
    contents = written(shared.groupBy("gram", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first")).alias("at")))
    placed = shared.join(contents, ["gram", "content"])
    whole = placed.where("n > 1").select("text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end")).distinct()
    wanted = (placed.where(F.col("mixed") & (F.col("at") == F.struct("text_key", "first")))
              .select("text_key", "first", "last", "anchor", (F.col("n") == 1).alias("alone")).distinct()
              .groupBy("text_key").agg(F.collect_list(F.struct("first", "last", "anchor", "alone")).alias("wanted")))
    bands = written(texts.join(written(wanted), "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("wanted").alias("wanted"))
                    .mapInArrow(_band_rows(length), "key long, text_key long, start long, offset long, alone boolean, bytes binary"))
    compared = dealt_by_key(bands, "text_key", group_rows).select(bands.columns).mapInArrow(_repeated_rows(length), "text_key long, start long, end long")
    return whole.union(compared)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("n_spans", LongType())]))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans, and the number of runs taken out."""
    kept, counts = [], []
    for text, found in zip(texts, spans):
        raw, at, parts = (text.as_py() or "").encode(), 0, []
        runs = merged([(s["start"], s["end"]) for s in found.as_py() or ()])
        for start, end in runs:
            parts.append(raw[at:start])
            at = end
        kept.append(b"".join([*parts, raw[at:]]))
        counts.append(len(runs))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64())], ["kept", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, **options) -> DataFrame:
    """One row per document: id, ``n_bytes``, the bytes ``kept`` and ``n_spans`` removed runs.

    Every byte within a string of ``length`` bytes that starts at another place of the
    corpus too goes, the first copy included.  Null texts are empty; repeated rows are
    copies of each other.
    """
    spans = written(repeated_spans(docs, text_col, length, **options)
                    .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    cut = rows.join(spans, "text_key", "left").withColumn("cut", without_spans("text", "spans"))
    return cut.select(id_col, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.*")
