"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken ``target / source size`` times.  With
the documents in order, these expectations add up along the source; one random offset is
added, and a document is taken once for each whole number its own share steps over.  Taken
words then stay within the size of one document of the target, because the order is by
size.  The offset comes from the source's name and a seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scale import with_rank
from tidepool.llm.words import n_words
from tidepool.session import written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
# Offsets are multiples of 2**-20, exact next to any rank a source can reach.
_STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """How many words each source should give.

    ``sizes`` has ``no_source, source, size``.  Sources in code-point order, the one of rows
    without a source last, take ``weights`` in turn and divide ``share`` times all words.
    No target exceeds ``most`` times its source; what is cut off goes to the others by
    weight, until none is above.
    """
    totals = sizes.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"))
    placed = with_rank(totals, [], [F.col("no_source"), F.col("source")], "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = written(placed.withColumn("weight", turn)
                         .withColumn("most", (most * F.col("source_size")).cast("double")))
    words = placed.agg(F.sum("source_size")).first()[0] or 0
    level, previous = 0.0, -1.0
    while level > previous:
        full = F.col("most") <= F.col("weight") * level
        taken, open_weight = placed.agg(F.sum(F.when(full, F.col("most"))),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        previous, level = level, (share * words - (taken or 0.0)) / open_weight if open_weight else level
    return placed.select("no_source", "source", "source_size",
                         F.least("most", F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        seed: int = 0, **options) -> DataFrame:
    """One row per document: ``size``, its source's ``source_size`` and ``target``, ``copies``.

    Sizes are words.  A null text has size 0; rows that share source and id count as one
    document and are taken together.  Columns: ``no_source, source, <id>, ...``, where
    ``source`` is empty for rows without one.
    """
    sizes = written(
        docs.select(*source_key(F.col(source_col)), F.col(id_col).alias("id"), n_words(F.col(text_col)).alias("size"))
        .groupBy("no_source", "source", "id").agg(F.sum("size").alias("size")))
    targets = source_targets(sizes, **options)
    ranked = with_rank(sizes, ["no_source", "source"], [F.col("size").desc(), F.col("id")], "place")
    offset = (F.pmod(F.xxhash64("no_source", "source", F.lit(seed)), F.lit(_STEPS)) + 0.5) / _STEPS
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    steps = F.floor(rate * F.col("place") + offset) - F.floor(rate * (F.col("place") - 1) + offset)
    return (ranked.join(written(targets), ["no_source", "source"])
            .select("no_source", "source", F.col("id").alias(id_col), "size", "source_size", "target",
                    steps.alias("copies")))


def source_key(source: Column) -> list[Column]:
    """A source as two columns that are never null and sort rows without a source last."""
    return [source.isNull().alias("no_source"), F.coalesce(source, F.lit("")).alias("source")]


def take(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns unchanged."""
    copies = (mix(docs, id_col, source_col, **options).where("copies > 0")
              .select(F.col("no_source").alias("_no_source"), F.col("source").alias("_source"),
                      F.col(id_col).alias("_id"), "copies"))
    no_source, source = source_key(F.col(source_col))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_key"),
                       no_source.alias("_of_none"), source.alias("_of"))
    taken = rows.join(copies, rows["_key"].eqNullSafe(copies["_id"]) & (rows["_of"] == copies["_source"])
                      & (rows["_of_none"] == copies["_no_source"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
