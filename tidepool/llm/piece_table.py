"""Fill-in-the-middle training texts, made from piece tables.

A document is never copied to be rearranged.  It is a list of pieces, each naming a buffer,
a start and an end: buffer 0 is the immutable text, buffer 1 holds the sentinels.  Cutting
splits a piece in two, an arrangement is a permutation of pieces, the inverse permutation
restores the document, and digests are taken piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
#: Each form's pieces in output order, as places in: sentinels P, S, M, then prefix, middle, suffix.
FORMS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}
#: Percentage of documents that stay as they are, and of the others that put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

Piece = tuple[int, int, int]


def cut(piece: Piece, *places: int) -> list[Piece]:
    """``piece`` split at ascending distances from its start."""
    buffer, start, end = piece
    bounds = [start, *(start + place for place in places), end]
    return [(buffer, a, b) for a, b in zip(bounds, bounds[1:])]


def arranged(n: int, form: str, prefix: int | None, middle: int | None) -> list[Piece]:
    """The pieces of a text of ``n`` characters in the order of ``form``, cut by two lengths."""
    whole = (0, 0, n)
    if form not in FORMS:
        return [whole]
    pieces = [*cut((1, 0, len(SENTINELS)), len(PREFIX), len(PREFIX + SUFFIX)), *cut(whole, prefix, prefix + middle)]
    return [pieces[i] for i in FORMS[form]]


def restored(output: str, form: str) -> list[Piece]:
    """The pieces of ``output`` that make up the document again; needs nothing but the form."""
    if form not in FORMS:
        return [(0, 0, len(output))]
    order = FORMS[form]
    bounds, at = [], 0
    for i in order[::2]:
        at = output.index((PREFIX, SUFFIX, MIDDLE)[i], at)
        bounds += [at, at + 3]
        at += 3
    pieces = cut((0, 0, len(output)), *bounds)[1:]
    inverse = sorted(range(len(order)), key=order.__getitem__)
    return [pieces[i] for i in inverse[3:]]


def parts(pieces: Iterable[Piece], text: str) -> Iterable[str]:
    """The strings that pieces stand for."""
    buffers = text, SENTINELS
    return (buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: Iterable[Piece], text: str) -> str:
    """SHA-256 of what pieces stand for in UTF-8, in lowercase hex digits."""
    sha = hashlib.sha256()
    for part in parts(pieces, text):
        sha.update(part.encode())
    return sha.hexdigest()


def _column(make: Callable[..., str | None]) -> Callable[..., Column]:
    @F.arrow_udf(StringType())
    def made(*columns: pa.Array) -> pa.Array:
        return pa.array((make(*row) for row in zip(*(c.to_pylist() for c in columns))), pa.string())

    return made


output_text = _column(lambda text, form, prefix, middle: "".join(parts(arranged(len(text), form, prefix, middle), text)))
output_digest = _column(lambda text, form, prefix, middle: digest(arranged(len(text), form, prefix, middle), text))
restored_text = _column(lambda output, form: "".join(parts(restored(output, form), output)))
restored_digest = _column(lambda output, form: digest(restored(output, form), output))


def draw(id_: Column, seed: int, number: int) -> Column:
    """The ``number``-th of eight unsigned 32-bit numbers that belong to an id."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), id_.cast("string")), 256)
    return F.conv(F.substring(digits, 8 * number + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """One row per document: id, ``text``, its length ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Two places drawn for each id cut the text; lengths are in code points.  ``form`` is ``plain``
    and the lengths are null where the text stays as it is: for ``PLAIN`` percent of the
    documents, for empty and null texts, for texts that hold a sentinel, and for rows
    without an id.  Repeated rows are treated alike.
    """
    docs = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .withColumn("n", F.char_length("text").cast("long")))
    first, second, plain, order = (draw(F.col("id"), seed, i) for i in range(4))
    first, second = first % (F.col("n") + 1), second % (F.col("n") + 1)
    whole = F.col("id").isNull() | (F.col("n") == 0) | F.col("text").rlike("<[PSM]>") | (plain % 100 >= 100 - PLAIN)
    form = F.when(whole, "plain").when(order % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cut_only = lambda length: F.when(F.col("form") != "plain", length)
    return (docs.withColumn("form", form)
            .withColumns({"prefix_chars": cut_only(F.least(first, second)), "middle_chars": cut_only(F.abs(first - second))})
            .withColumn("output", output_text("text", "form", "prefix_chars", "middle_chars"))
            .withColumnRenamed("id", id_col))
