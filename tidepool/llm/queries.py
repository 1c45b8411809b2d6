"""The operators as jobs over a folder of tables: each takes ``(spark, folder)``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (byte_bpe, cap_filters, co_training, collocations, line_dedup, mixing, piece_table,
                          quality_rules, relative_lz, simhash, suffix_dedup, token_counts, url_filters)
from tidepool.session import table


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(data: Column) -> Column:
    """SHA-256 of a binary column in lowercase hex digits."""
    return F.sha2(data, 256)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_groups(table(spark, folder, "documents"))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that most documents of its source share."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents"), "source")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return tokens.select("doc_id", "n_tokens", sha256(F.col("token_ids")).alias("ids_sha256"),
                         sha256(F.col("decoded")).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.with_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the latest policy."""
    entries = quality_rules.ledger(table(spark, folder, "documents"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~quality_rules.passes(F.col("failed"), 1)).alias("base_failed"),
                          quality_rules.passes(F.col("failed"), max(quality_rules.POLICIES)).alias("kept"), "failed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those of its label."""
    return cap_filters.near_groups(table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the template of its path."""
    return url_filters.judge(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return co_training.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    cut = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                      sha256(F.col("kept")).alias("kept_sha256"))


def copied_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    cut = relative_lz.remove_copied(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and arranged for fill-in-the-middle training, with digests of
    the result and of the document restored from it."""
    made = piece_table.rearrange(table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       piece_table.output_digest("text", "form", "prefix_chars", "middle_chars").alias("output_sha256"),
                       piece_table.restored_digest("output", "form").alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
