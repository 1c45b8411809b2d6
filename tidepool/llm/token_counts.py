"""Exact token counts at every prefix of a text, by dynamic programming.

For byte-level BPE, each prefix of a word ends in exactly one possible last token: the one
that is compatible with the last token of the prefix before it.  So the count at a prefix
is one more than the count where its last token starts, and one pass over a word gives all
of them.  Questions about truncation or token budgets are then answered from the counts,
without encoding the text again.

The tokenizer comes from a ``tokenizers`` JSON file with a byte-level BPE model.  Strings of
special tokens count as one token wherever they occur, as that library has it by default.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_BLANK = regex.compile(r"\s*")
_WORDS_KEPT = 1 << 18


def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, reversed.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Token counts of texts and of all their prefixes."""

    def __init__(self, tokenizer: bytes) -> None:
        spec = json.loads(tokenizer)
        to_byte = _byte_of_char()
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        self.rank = {bytes(to_byte[c] for c in a + b): i for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | set(self.rank)
        #: Last three bytes of a text -> length of the longest token that ends so, if over 2.
        self.reach: dict[bytes, int] = {}
        for token in self.rank:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        special = [t["content"] for t in spec.get("added_tokens", ())]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.joins = lru_cache(1 << 18)(self._joins)
        self.word = lru_cache(_WORDS_KEPT)(lambda word: self.counts(word.encode())[-1])

    def merged(self, word: bytes) -> list[bytes]:
        """``word`` with its merges applied in order of rank; for short strings."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _joins(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can follow ``before`` (empty: start a word) in an encoding."""
        return self.merged(before + token) == ([before, token] if before else [token])

    def counts(self, word: bytes) -> list[int]:
        """Token counts of ``word[:i]`` for every i from 0 on; ``word`` must be one split match."""
        count, last = [0], [b""]
        tokens, joins, reach = self.tokens, self.joins, self.reach
        for end in range(1, len(word) + 1):
            longest = reach.get(word[end - 3:end], 2) if end > 2 else end
            for start in range(end - longest if end > longest else 0, end):
                token = word[start:end]
                if token in tokens and joins(last[start], token):
                    count.append(count[start] + 1)
                    last.append(token)
                    break
        return count

    def total(self, text: str) -> int:
        """The number of tokens of a text."""
        if self.special is None:
            return sum(map(self.word, SPLIT.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.word, SPLIT.findall(part))) for part in parts)

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of ``text[:i]`` for every i from 0 to its length."""
        out = np.zeros(len(text) + 1, np.int32)
        start = done = 0
        for found in [*(self.special.finditer(text) if self.special else ()), None]:
            end = found.start() if found else len(text)
            self._ordinary(text[start:end], done, out[start:end + 1])
            if found:
                # A special string cut short is ordinary text, joined to what comes before it.
                for cut in range(found.start() + 1, found.end()):
                    out[cut] = done + sum(map(self.word, SPLIT.findall(text[start:cut])))
                done = int(out[end]) + 1
                start = found.end()
                out[start] = done
        return out

    def _ordinary(self, text: str, done: int, out: np.ndarray) -> None:
        """Fill in the counts of a part without special strings, ``done`` tokens after the start."""
        out[0] = done
        space_from, space_done = 0, done
        for match in SPLIT.finditer(text):
            word, at = match[0], match.start()
            if not (at and _BLANK.fullmatch(text, at - 1, at + 1)):
                space_from, space_done = at, done
            blank = _BLANK.match(word).end()
            if blank:
                # A prefix that ends in white space has all of it as one match.
                run = self._at_chars(text[space_from:at + blank])
                out[at + 1:at + blank + 1] = space_done + run[at - space_from + 1:]
            if blank < len(word):
                inner = self._at_chars(word)
                out[at + blank + 1:at + len(word) + 1] = done + inner[blank + 1:]
                if word in ("'re", "'ve", "'ll"):
                    out[at + 2] = done + self.word(word[0]) + self.word(word[1])
            done += self.word(word)

    def _at_chars(self, word: str) -> np.ndarray:
        """Counts of one split match at the ends of its characters."""
        ends = np.cumsum([0, *(len(c.encode()) for c in word)])
        return np.array(self.counts(word.encode()), np.int32)[ends]


@lru_cache(maxsize=2)
def counter(tokenizer: bytes) -> PrefixCounter:
    """The counter of a tokenizer file's content, built once per process."""
    return PrefixCounter(tokenizer)


def token_count(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """The number of tokens of a text column; 0 for null."""
    blob = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        total = counter(blob.value).total
        return pa.array([total(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def prefix_counts(spark: SparkSession, tokenizer_file: str, text: Column) -> Column:
    """Token counts of every prefix of a text column, from no character to all of them."""
    blob = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    @F.arrow_udf(ArrayType(IntegerType()))
    def counts(texts: pa.Array) -> pa.Array:
        prefixes = counter(blob.value).prefixes
        return pa.array((prefixes(t.as_py() or "") for t in texts), pa.list_(pa.int32()))

    return counts(text)


def chars_within(counts: Column, budget: int) -> Column:
    """The longest prefix, in characters, whose stored count is within a token budget."""
    return F.array_max(F.transform(counts, lambda n, i: F.when(n <= budget, i)))


def with_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``."""
    n_tokens = token_count(docs.sparkSession, tokenizer_file, F.col(text_col))
    return (docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
