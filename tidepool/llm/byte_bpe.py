"""Byte-level BPE encoding and decoding with a local rank file.

Texts become packed token ids (little-endian unsigned 32-bit integers, the usual layout of
token files) and go back to the exact bytes they came from.  Special tokens do not exist
here: their strings are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: How text is split before merging; tokens never cross the matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_TYPE = np.dtype("<u4")

#: No match goes from a character that is not white space on to white space, and none looks
#: back, so a text cut there has the same matches as the whole.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
_CHUNK = 1 << 18


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: one base64 token and its rank a line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def chunks(text: str, size: int = _CHUNK) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where matches never cross."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, ranks: bytes) -> bytes:
    """The packed token ids of one text; none for a null text."""
    encode = encoding(ranks).encode_ordinary
    return b"".join(np.array(encode(part), ID_TYPE).tobytes() for part in chunks(text or ""))


def decode_ids(ids: bytes | None, ranks: bytes) -> bytes:
    """The bytes that packed token ids stand for."""
    return encoding(ranks).decode_bytes(np.frombuffer(ids or b"", ID_TYPE).tolist())


def _per_value(spark: SparkSession, ranks_file: str, convert):
    """A column function applying ``convert(value, ranks)``; tasks get the file's content."""
    ranks = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    @F.arrow_udf(BinaryType())
    def converted(values: pa.Array) -> pa.Array:
        return pa.array((convert(v.as_py(), ranks.value) for v in values), pa.binary())

    return converted


def token_ids(spark: SparkSession, ranks_file: str, text: Column) -> Column:
    """The packed token ids of a text column."""
    return _per_value(spark, ranks_file, encode_text)(text)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``token_ids`` (packed) and ``n_tokens``.

    Null and empty texts have no tokens; repeated rows are encoded each.
    """
    ids = token_ids(docs.sparkSession, ranks_file, F.col(text_col))
    return (docs.select(F.col(id_col), ids.alias("token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long")))


def decode(tokens: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes its packed ids stand for."""
    return tokens.withColumn("decoded", _per_value(tokens.sparkSession, ranks_file, decode_ids)(F.col(ids_col)))
