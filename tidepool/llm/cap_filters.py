"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if it points within a cap around it.  Two
close vectors share a filter with high probability, distant ones hardly ever.  Directions
are products of short random code words, one per half of the rotated vector, so the
filters a vector passes are listed without looking at all of them.  Vectors are joined on
their filters and every candidate pair is verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tidepool.llm.scale import dealt_by_key, whole_groups
from tidepool.operators.graph import smallest_reachable, united
from tidepool.session import written

COSINE = 0.93
#: Rotations, code words per half, and the cap's height in standard deviations of a random
#: direction: about 16 of 6,272 filters per vector find 98% of the pairs with cosine 0.93.
ROTATIONS, WORDS, HEIGHT = 8, 28, 2.75
_ROWS = 1024
#: A filter with more vectors is compared in parts; 20,000 close vectors take one core some 20 seconds.
GROUP_ROWS = 20_000


@lru_cache(maxsize=4)
def product_codes(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per rotation, the code words of both halves as columns over the components of a vector."""
    random = np.random.default_rng(size)
    codes = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        halves = []
        for part in np.array_split(rotation, 2, axis=1):
            words = random.standard_normal((part.shape[1], WORDS))
            halves.append(part @ (words / np.maximum(np.linalg.norm(words, axis=0), 1e-9) / np.sqrt(2)))
        codes.append((halves[0], halves[1]))
    return codes


def passed(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters that unit vectors pass: row numbers, sorted, and filter numbers."""
    height = min(0.5, HEIGHT / np.sqrt(vectors.shape[1]))
    rows, filters = [], []
    for at, (left, right) in enumerate(product_codes(vectors.shape[1])):
        a, b = vectors @ left, vectors @ right
        row, word = np.nonzero(a + b.max(axis=1, keepdims=True) >= height)
        found, other = np.nonzero(a[row, word][:, None] + b[row] >= height)
        rows.append(row[found])
        filters.append((at * WORDS + word[found]) * WORDS + other)
    row, found = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((found, row))
    return row[order], found[order]


def unit(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of one length as unit vectors in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@F.arrow_udf(ArrayType(IntegerType()))
def filters_of(vectors: pa.Array) -> pa.Array:
    """The sorted filter numbers of each vector."""
    out: list = [None] * len(vectors)
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        row, found = passed(unit(vectors.take(pa.array(at))))
        for i, own in zip(at, np.split(found, np.searchsorted(row, np.arange(1, len(at))))):
            out[i] = own
    return pa.array(out, pa.list_(pa.int32()))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _members(filters: pa.Array, below: int) -> tuple[np.ndarray, np.ndarray]:
    """The filters under ``below`` that vectors pass: their row numbers and filter numbers."""
    numbers, row = filters.flatten().to_numpy(), np.repeat(np.arange(len(filters)), filters.value_lengths().to_numpy())
    earlier = numbers < below
    return row[earlier], numbers[earlier]


def _share(left: pa.Array, right: pa.Array, below: int) -> np.ndarray:
    """Which vectors of two tiles share a filter under ``below``, as a product of their memberships."""
    (i, a), (j, b) = _members(left, below), _members(right, below)
    common = np.intersect1d(a, b)
    passes = np.zeros((2, max(len(left), len(right)), len(common)), np.float32)
    for side, row, found in ((0, i, a), (1, j, b)):
        known = np.isin(found, common)
        passes[side, row[known], np.searchsorted(common, found[known])] = 1
    return passes[0, :len(left)] @ passes[1, :len(right)].T > 0


def _links(table: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    """Per vector and filter group: id, the first id it is joined with by any chain of links, and links first found here.

    Groups are compared in tiles of ``_ROWS`` by ``_ROWS`` vectors, so memory doesn't grow with
    the number of links.
    """
    key = table["key"].to_numpy()
    edges = np.r_[0, np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)]
    columns = {c: table[c].to_numpy() for c in ("id", "copies", "filter", "part", "low", "high")}
    vectors, filters = table["vector"].combine_chunks(), table["filters"].combine_chunks()
    for start, end in zip(edges[:-1], edges[1:]):
        n = end - start
        if n < 2:
            continue
        ids, copies, current, part, low, high = (c[start:end] for c in columns.values())
        x, own, links, joined = unit(vectors.slice(start, n)), filters.slice(start, n), np.zeros(n, np.int64), np.arange(n)
        for at, to in ((at, to) for at in range(0, n, _ROWS) for to in range(at, n, _ROWS)):
            i, j = np.nonzero(x[at:at + _ROWS] @ x[to:to + _ROWS].T >= least)
            here = ((i + at < j + to) & (np.minimum(part[i + at], part[j + to]) == low[0])
                    & (np.maximum(part[i + at], part[j + to]) == high[0]))
            i, j = i[here], j[here]
            if not len(i):
                continue
            joined = united(joined, i + at, j + to)
            new = ~_share(own.slice(at, _ROWS), own.slice(to, _ROWS), current[0])[i, j]
            i, j = i[new] + at, j[new] + to
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
        told = np.flatnonzero((links > 0) | (joined < np.arange(n)))
        if len(told):
            yield pa.record_batch([pa.array(ids[told]), pa.array(ids[joined[told]]), pa.array(links[told])],
                                  ["a", "b", "n"])


def near_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label", least: float = COSINE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels are linked at a cosine of ``least`` or more; those without a
    label or a direction link with nothing.  Equal vectors are searched for once and count
    as links of each other.  Ids are longs; rows that share one are one node, rows without
    one are on their own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    distinct = written(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
                       .groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    filtered = (distinct.select("label", "vector", "copies", F.col("first").alias("id"), filters_of("vector").alias("filters"))
                .withColumn("filter", F.explode("filters"))
                .withColumn("key", F.xxhash64("label", F.size("vector"), "filter")).drop("label"))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, _ROWS * 32):
            yield from _links(table, least)

    found = written(dealt_by_key(filtered, "id", group_rows).mapInArrow(verify, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    named = smallest_reachable(found.select("a", "b")).toDF("first", "component")
    known = written(distinct.join(counts, "first", "left").join(named, "first", "left")
                    .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "first").alias("component")))
    return (rows.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
