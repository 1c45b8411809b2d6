"""Tables as streams: every row appended to a table, from its first row on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.topics import ANY_AGE


def tail_table(spark: SparkSession, name: str, **options: str) -> DataFrame:
    """Stream the rows appended to catalog table ``name``.

    For a table format with snapshots (Iceberg, Delta) pass its options, for example
    ``{"stream-from-timestamp": "0"}``.  A plain file table is tailed through its files,
    which is right only for append-only tables.
    """
    reader = spark.readStream
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.table(name)


def tail_files(spark: SparkSession, path: str, schema, file_format: str = "parquet",
               glob: str | None = None) -> DataFrame:
    """Stream the rows of files appearing under ``path`` (all present files first)."""
    reader = spark.readStream.schema(schema).format(file_format).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
