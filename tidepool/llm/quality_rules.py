"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit
per failed rule, so a policy is a bit mask: applying another version of the policy, or
asking what a rule adds to it, reads the ledger and never the texts again.

A null text has no words: every count is zero and only the word minimum fails.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper_words", "n_echoes")

#: Rule name -> whether a document fails it, given its measurements.  The position is the bit.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "word_length": lambda m: (m.word_chars < 3 * m.n_words) | (m.word_chars > 12 * m.n_words),
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "shouting": lambda m: 2 * m.n_upper_words > m.n_words,
    "stutter": lambda m: 5 * m.n_echoes > m.n_words,
}

#: Policy version -> rules a kept document must pass.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    windows = zip(*(islice(words, i, None) for i in range(width)))
    hashes = np.fromiter(map(hash, windows), np.int64, n)
    ordered = np.sort(hashes)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return 0
    starts = np.flatnonzero(np.isin(hashes, shared)).tolist()
    counts = Counter(tuple(words[i:i + width]) for i in starts)
    edges = np.zeros(len(words) + 1, np.int64)
    for i in starts:
        if counts[tuple(words[i:i + width])] > 1:
            edges[i] += 1
            edges[i + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words),
            len(text) - sum(map(text.count, " \t\n\v\f\r")),
            len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            len(lines),
            sum(map(bytes.isupper, words)),
            sum(map(eq, words, islice(words, 1, None))))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measurements(texts: pa.Array) -> pa.Array:
    """The measurements of each text as one struct."""
    table = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], MEASURES)


def failure_bits(m: Column) -> Column:
    """One bit for each rule that the measurements ``m`` fail."""
    bits = [F.when(fails(m), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed``, a bit per failed rule.

    Repeated rows give repeated ledger rows; other columns of ``docs`` are not carried.
    """
    measured = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("m"))
    return measured.select(id_col, "m.*", failure_bits(F.col("m")).alias("failed"))


def passes(failed: Column, version: int) -> Column:
    """Whether a ledger's failure bits satisfy a policy version."""
    return failed.bitwiseAND(F.lit(mask_of(POLICIES[version]))) == 0


def ablation(entries: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: documents failing it, and failing it alone.

    ``n_alone`` is the number of documents the policy would gain without the rule.  The
    ledger is first reduced to one row per distinct bit pattern.
    """
    mask = mask_of(POLICIES[version])
    patterns = (entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask_of((rule,))).alias("bit"))
                      for rule in POLICIES[version]])
    return (patterns.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))
                       .otherwise(0)).alias("n_alone")))


def keep_passing(docs: DataFrame, version: int = max(POLICIES), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes a policy version, with all columns unchanged."""
    return docs.where(passes(failure_bits(measurements(F.col(text_col))), version))
