"""Helpers that keep a large group out of a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import written

#: Groups beyond this many rows are compared in parts, each pair of parts in a task of its own.
GROUP_ROWS = 50_000


def with_rank(df: DataFrame, groups: list[str], order: list, name: str) -> DataFrame:
    """``df`` with the 1-based position of each row in its group, groups of any size.

    Rows are range-partitioned by group and order, numbered inside each partition, and
    the numbers are shifted by what earlier partitions hold of the group.  Columns of
    ``groups`` must not be null, and ``order`` should leave no ties.
    """
    keys = [F.col(g) for g in groups] + order
    placed = written(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("_at", F.monotonically_increasing_id())
                     .withColumn("_part", F.shiftright("_at", 33)))
    runs = placed.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = written(runs.select(*groups, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                                                    - F.col("_first") + 1).alias("_shift")))
    return (placed.join(shifts, [*groups, "_part"])
            .withColumn(name, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def dealt_by_key(rows: DataFrame, id_col: str, most: int = GROUP_ROWS) -> DataFrame:
    """``rows`` dealt out by their long column ``key`` and sorted by it, for ``whole_groups``.

    A key with over ``most`` rows is split into parts, and every pair of parts becomes a key
    of its own, so any two rows of the key still meet and no task holds more than two
    parts.  Columns ``part, low, high`` say which part a row is of and which two its new key
    brings together; two rows should be compared only where their parts are just these.
    """
    large = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most))
    parts = F.coalesce(F.ceil(F.col("_n") / most), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64(id_col), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1),
                        lambda other: F.struct(F.least("part", other).alias("low"),
                                               F.greatest("part", other).alias("high")))
    return (rows.join(large, "key", "left").withColumn("part", part)
            .withColumn("_pair", F.explode(pairs)).select("*", "_pair.*").drop("_n", "_pair")
            .withColumn("key", F.when(F.col("high") > 0, F.xxhash64("key", "low", "high")).otherwise(F.col("key")))
            .repartition("key").sortWithinPartitions("key"))


def whole_groups(batches: Iterable[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``, no key in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table[:cut]
            held = table[cut:].combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)
