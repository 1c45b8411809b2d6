"""Hashes of all words of many texts at once, and sets of hashes of a fixed size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.suffix_dedup import PrefixHashes

#: Bits of a set: 16 MB, whatever it holds.
SET_BITS = 1 << 27
_SLICE_BYTES = 1 << 21
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high and low bits all depend on every bit of the given ones."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The words of some texts in order: place in ``data``, hash, and the place of their text."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = b" ".join(texts) + b" "
        raw = np.frombuffer(self.data, np.uint8)
        inside = ~_SPACES[raw]
        change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = (np.r_[0, change] if inside[0] else change).reshape(-1, 2).T
        self.hashes = mixed(PrefixHashes(raw).of(self.starts, self.ends))
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.text = np.searchsorted(text_ends, self.starts, side="right")
        self.first = np.searchsorted(self.text, np.arange(len(texts)))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts as bytes, a few megabytes of text at once; a longer text stands alone."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, value in enumerate(batch[column]):
            raw = value.as_buffer().to_pybytes() if value.is_valid else b""
            if texts and size + len(raw) > _SLICE_BYTES:
                yield batch[start:i], texts
                start, size, texts = i, 0, []
            texts.append(raw)
            size += len(raw)
        if texts:
            yield batch[start:], texts


def hash_set(hashes: DataFrame) -> bytes:
    """A set of the hashes in the only column.

    It has one bit for all hashes with the same last 27 bits, so it may seem to hold others
    too, the more the fuller it is.  It never lacks one.
    """
    of = F.col(hashes.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), of.bitwiseAND(63).cast("int"))
    found = hashes.groupBy(F.shiftright(of.bitwiseAND(SET_BITS - 1), 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(SET_BITS // 64, "<i8")
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.tobytes()


def in_set(held: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a set may hold."""
    place = hashes & np.uint64(SET_BITS - 1)
    return (np.frombuffer(held, np.uint8)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
