"""Catalog tables for ingest targets: create when absent, never drop unless asked.

The provider is a parameter (``parquet`` by default; ``iceberg`` or ``delta`` where their
connectors are installed), so the same job lands in whichever table format the catalog
offers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidepool.functions import avro


def create_table(spark: SparkSession, name: str, schema: T.StructType | None = None,
                 provider: str = "parquet",
                 location: str | None = None, if_exists: str = "keep",
                 partition_by: tuple[str, ...] = ()) -> bool:
    """Create ``name`` with ``schema`` unless it exists; returns True when it was created.

    ``if_exists`` is 'keep' (leave an existing table as it is) or 'replace' (drop and
    recreate it, only on explicit request).
    """
    if if_exists not in ("keep", "replace"):
        raise ValueError("if_exists must be 'keep' or 'replace'")
    if spark.catalog.tableExists(name):
        if if_exists == "keep":
            return False
        spark.sql(f"DROP TABLE {name}")
    options = {}
    if location:
        options["path"] = location
    if partition_by:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING {provider} "
                  f"PARTITIONED BY ({', '.join(partition_by)}){where}")
        return True
    spark.catalog.createTable(name, source=provider, schema=schema, **options)
    return True


def add_missing_columns(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that the table lacks; its rows have nulls there."""
    held = {c.lower() for c in spark.table(name).columns}
    new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in held)
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new})")


def table_from_avro_schema(spark: SparkSession, name: str, schema_json: str,
                           extra: T.StructType | None = None, **kw) -> bool:
    """Create a table whose columns follow an Avro record schema (plus ``extra`` columns first)."""
    record = avro.record_struct(avro.parse_schema(schema_json))
    fields = list(extra.fields if extra else []) + [
        T.StructField(f.name, f.dataType, True) for f in record.fields]
    return create_table(spark, name, T.StructType(fields), **kw)


def sample_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a sample file: CSV (header names, all strings) or Parquet, by suffix in any case.

    Any other suffix raises ``ValueError`` rather than returning an empty schema.
    """
    lower = path.lower()
    if lower.endswith(".csv"):
        header = (spark.read.option("header", "true").option("multiLine", "true")
                  .option("escape", '"').option("inferSchema", "false").csv(path).schema)
        return T.StructType([T.StructField(f.name.lstrip("﻿"), T.StringType(), True)
                             for f in header.fields])
    if lower.endswith(".parquet"):
        return spark.read.parquet(path).schema
    raise ValueError(f"unsupported_format: {path}")
