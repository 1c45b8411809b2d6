"""Sample files: the schema a landing table takes from a sample of its input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.streaming.tables import sample_schema

UNSUPPORTED = "unsupported_format"
_SAMPLES_AT_ONCE = 32

REPORT_SCHEMA = "sample_name string, position int, column_name string, column_type string, error string"


def sample_schema_report(spark: SparkSession, samples: dict[str, str]) -> DataFrame:
    """One row per sample and column (position from 1, Spark simple type name).

    ``samples`` maps a sample name to its path.  CSV (header names, all strings) and
    Parquet are recognised by suffix in any case; any other sample gives one row with
    error 'unsupported_format'.  Only each file's header or footer is read, many at a time.
    """
    def schema_of(path: str) -> T.StructType | None:
        try:
            return sample_schema(spark, path)
        except ValueError:
            return None

    with ThreadPoolExecutor(_SAMPLES_AT_ONCE) as pool:
        schemas = list(pool.map(schema_of, samples.values()))
    rows = []
    for name, schema in zip(samples, schemas):
        if schema is None:
            rows.append((name, None, None, None, UNSUPPORTED))
            continue
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString(), None))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
