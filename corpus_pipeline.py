"""A training-corpus pipeline: documents in, clean and mixed token sequences out.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read back before the next one.  All stages but the last return the columns of
``documents``; its own columns never steer a stage other than ``doc_id``, ``text``, ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import byte_bpe, line_dedup, mixing, quality_rules, simhash
from tidepool.llm.queries import tokenizer_file
from tidepool.session import table, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_passing(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return line_dedup.drop_boilerplate(docs, "source").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return mixing.take(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
