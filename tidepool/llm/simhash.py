"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Two fingerprints that differ in few bits agree on most blocks of bits, so they meet under
at least one pair of blocks.  The fingerprints that meet are sorted by Gray rank, which
puts similar ones side by side, and indexed as a tree: a node holds the bits that all
fingerprints below it share and its parent does not have yet.  A search adds up the
differences on its way down and leaves a whole subtree once they exceed the limit.

Only groups are reported, not their pairs, so a subtree that is known to be in the group of
the fingerprint searched for is left out as well.  This keeps large groups cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidepool.llm.scale import GROUP_ROWS, dealt_by_key, whole_groups
from tidepool.operators.graph import smallest_reachable
from tidepool.session import written

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FAN = 8
_SLICE = 1 << 18


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends[min(width, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _SLICE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _SLICE], ends[at:at + _SLICE])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column, as signed longs."""
    @F.arrow_udf(LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def gray_rank(bits: Column) -> Column:
    """The position of a bit pattern in the reflected Gray code."""
    return reduce(lambda b, by: b.bitwiseXOR(F.shiftrightunsigned(b, by)), (1, 2, 4, 8, 16, 32), bits)


def block_masks(most: int) -> list[int]:
    """Masks of which one at least covers no difference, if ``most`` bits at most differ.

    The 64 bits are cut into two blocks more than there may be differences; each mask is a
    pair of blocks.
    """
    cuts = np.linspace(0, 64, most + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


class GrayIndex:
    """Fingerprints sorted by group and Gray rank, with the tree of the bits they share."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        self.root = np.arange(len(prints))
        self.levels = []  # from the leaves up: shared bits, their values, first child of each node
        group, ones, zeros = groups, prints, ~prints
        while True:
            first = np.r_[True, group[1:] != group[:-1]]
            self.levels.append([ones | zeros, ones, None])
            if first.all():
                break
            place = np.arange(len(group)) - np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
            starts = np.flatnonzero(place % _FAN == 0)
            group, ones, zeros = group[starts], np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            self.levels[-1][2] = np.r_[starts, len(place)]
        self.tops = np.cumsum(np.r_[True, groups[1:] != groups[:-1]]) - 1

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put the linked fingerprints into one group each, named by its first one."""
        root = self.root
        while len(apart := np.flatnonzero(root[a] != root[b])):
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
        self.root = root

    def one_group(self) -> list[np.ndarray]:
        """Per level, the group that all fingerprints below a node are in, or -1."""
        low = high = self.root
        out = [low]
        for _, _, starts in self.levels[:-1]:
            low, high = np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])
            out.append(np.where(low == high, low, -1))
        return out

    def link(self, most: int) -> np.ndarray:
        """For each fingerprint, the first one of its group; all links within groups are found."""
        n, top = len(self.prints), len(self.levels) - 1
        for step in range(1, min(n, _FAN)):
            near = (self.tops[step:] == self.tops[:-step]) & (np.bitwise_count(self.prints[step:] ^ self.prints[:-step]) <= most)
            self.unite(np.flatnonzero(near), np.flatnonzero(near) + step)
        for at in range(0, n, _SLICE):
            known = self.one_group()
            query = np.arange(at, min(n, at + _SLICE))
            stack = [(top, query, self.tops[query], np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64))]
            while stack:
                level, query, node, differing, above = stack.pop()
                if len(query) > _SLICE:
                    half = len(query) // 2
                    stack += [(level, query[part], node[part], differing[part], above[part])
                              for part in (slice(half), slice(half, None))]
                    continue
                shared, values, _ = self.levels[level]
                differing = differing + np.bitwise_count((self.prints[query] ^ values[node]) & shared[node] & ~above)
                keep = (differing <= most) & (known[level][node] != self.root[query])
                query, node, differing = query[keep], node[keep], differing[keep]
                if not len(query):
                    continue
                if level == 0:
                    self.unite(query, node)
                    continue
                starts = self.levels[level - 1][2]
                n_below = starts[node + 1] - starts[node]
                child = np.arange(n_below.sum()) - np.repeat(np.cumsum(n_below) - n_below, n_below) + np.repeat(starts[node], n_below)
                stack.append((level - 1, np.repeat(query, n_below), child, np.repeat(differing, n_below), np.repeat(shared[node], n_below)))
        return self.root


def near_links(prints: DataFrame, most: int = MOST_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` between ids that join all fingerprints differing in ``most`` bits or fewer.

    ``prints`` has one row per distinct fingerprint: ``id`` and the long ``print``.  Direct
    neighbours may be joined by a chain of links instead of one, and links may repeat.
    """
    masked = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(np.uint64(mask).astype(np.int64).item())))
                       for i, mask in enumerate(block_masks(most))])
    rows = prints.select("id", "print", gray_rank(F.col("print")).alias("rank"), F.explode(masked).alias("key"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, rank, bits = (table[c].to_numpy() for c in ("key", "rank", "print"))
            alone = np.r_[True, key[1:] != key[:-1]] & np.r_[key[1:] != key[:-1], True]
            kept = np.flatnonzero(~alone)
            if not len(kept):
                continue
            kept = kept[np.lexsort((rank[kept], key[kept]))]
            ids = table["id"].take(pa.array(kept))
            root = GrayIndex(key[kept], bits[kept].view(np.uint64)).link(most)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([ids.take(pa.array(x)).combine_chunks() for x in (linked, root[linked])], ["a", "b"])

    id_type = prints.schema["id"].dataType.simpleString()
    return (dealt_by_key(rows, "print", group_rows).select("key", "id", "print", "rank")
            .mapInArrow(search, f"a {id_type}, b {id_type}"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                most: int = MOST_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The latter is the smallest id reachable over near fingerprints.  Null, empty and blank
    texts have fingerprint 0, linked like any other.  Repeated rows stay; rows that share an
    id are judged each by its text.  Rows without an id link nothing.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), width).alias("print")))
    distinct = written(prints.groupBy("print").agg(F.min("id").alias("id")))
    found = smallest_reachable(near_links(distinct.where("id is not null"), most))
    named = written(distinct.join(found, distinct["id"] == found["node"], "left")
                    .select("print", F.coalesce("label", "id").alias("component_id")))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` per near-duplicate group, that of the smallest id, columns unchanged.

    Of rows that share an id, one stays.  Rows without an id all stay.
    """
    groups = near_groups(docs, id_col, text_col, **options).where(F.col(id_col).isNotNull())
    ids = written(groups.groupBy(F.col(id_col).alias("_id"))
                  .agg((F.min("component_id") < F.first(id_col)).alias("_other"), F.count(F.lit(1)).alias("_n"))
                  .where("_other or _n > 1"))
    # These ids grow with the documents, so they are never sent to every executor.
    others = ids.where("_other").select("_id").hint("merge")
    repeated = written(ids.where("not _other").select("_id"))
    firsts = docs.join(others, docs[id_col] == others["_id"], "left_anti")
    copies = docs.join(repeated, docs[id_col] == repeated["_id"], "left_semi").dropDuplicates([id_col])
    return firsts.join(repeated, firsts[id_col] == repeated["_id"], "left_anti").union(copies)
