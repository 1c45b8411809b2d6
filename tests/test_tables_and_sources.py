"""Catalog tables, topic scans, previews and the per-file hook: behaviour at the edges."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidepool.sources.tables import tail_table
from tidepool.sources.topics import ENVELOPE, DataLossError, topic_scan
from tidepool.streaming import jobs
from tidepool.streaming.tables import create_table, sample_schema
from tests.test_avro_codec import EVENT_V1, JAVA_BODIES


def test_existing_tables_are_kept_unless_replacement_is_asked(spark):
    root = tempfile.mkdtemp(prefix="run-tables-", dir="/tmp")
    schema = T.StructType([T.StructField("a", T.LongType())])
    assert create_table(spark, "kept", schema, location=f"{root}/kept")
    spark.createDataFrame([(1,), (2,)], schema).write.insertInto("kept")
    assert not create_table(spark, "kept", schema, location=f"{root}/kept")
    spark.catalog.refreshTable("kept")
    assert spark.table("kept").count() == 2
    assert create_table(spark, "kept", schema, if_exists="replace")
    assert spark.table("kept").count() == 0
    spark.sql("DROP TABLE kept")
    with pytest.raises(ValueError):
        create_table(spark, "x", schema, if_exists="drop")


def test_scan_from_lost_offsets_fails_unless_told_to_continue(spark):
    rows = [(None, b"v", "t", p, o, None, 0) for p in (0, 1) for o in range(5, 10)]
    df = spark.createDataFrame(rows + rows[:3], ENVELOPE)
    assert topic_scan(df, "t").count() == 10
    with pytest.raises(DataLossError):
        topic_scan(df, "t", {0: 2})
    assert topic_scan(df, "t", {0: 2}, fail_on_data_loss=False).count() == 10
    assert topic_scan(df, "t", {0: 8}).count() == 7


def test_sample_schema_by_suffix_in_any_case(spark):
    root = tempfile.mkdtemp(prefix="run-samples-", dir="/tmp")
    with open(f"{root}/s.CsV", "w", encoding="utf-8") as fh:
        fh.write("﻿a,b c,d\n1,2,3\n")
    assert [(f.name, f.dataType) for f in sample_schema(spark, f"{root}/s.CsV").fields] == [
        ("a", T.StringType()), ("b c", T.StringType()), ("d", T.StringType())]
    spark.createDataFrame([(1, "x")], "n bigint, s string").write.parquet(f"{root}/p.PARQUET")
    assert sample_schema(spark, f"{root}/p.PARQUET").simpleString() == "struct<n:bigint,s:string>"
    with pytest.raises(ValueError):
        sample_schema(spark, f"{root}/s.json")


def test_preview_prints_decoded_rows_to_a_sink(spark):
    import json

    root = tempfile.mkdtemp(prefix="run-preview-", dir="/tmp")
    rows = [(bytes.fromhex(JAVA_BODIES[1][1]),), (b"\x02\x03",)]
    spark.createDataFrame(rows, "value binary").write.parquet(f"{root}/topic")
    stream = spark.readStream.schema("value binary").parquet(f"{root}/topic")
    q = jobs.preview_bare_avro(stream, json.dumps(EVENT_V1), f"{root}/ck", sink="memory",
                               query_name="preview_rows")
    q.awaitTermination()
    got = spark.table("preview_rows").collect()
    assert sorted((r.event_type or "") for r in got) == ["", "view"]


def test_tailing_a_catalog_table(spark):
    root = tempfile.mkdtemp(prefix="run-tail-", dir="/tmp")
    schema = T.StructType([T.StructField("a", T.LongType())])
    create_table(spark, "tailed", schema, location=f"{root}/t")
    spark.createDataFrame([(1,), (2,)], schema).write.insertInto("tailed")
    q = (tail_table(spark, "tailed").writeStream.format("memory").queryName("tailed_rows")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.a for r in spark.table("tailed_rows").collect()) == [1, 2]
    spark.sql("DROP TABLE tailed")


def test_console_preview_keeps_the_batch_off_the_driver(spark, capfd):
    import json

    root = tempfile.mkdtemp(prefix="run-preview-", dir="/tmp")
    body = bytes.fromhex(JAVA_BODIES[1][1])
    spark.range(20_000).select(F.lit(body).alias("value")).write.parquet(f"{root}/topic")
    stream = spark.readStream.schema("value binary").parquet(f"{root}/topic")
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "300k")
    try:
        jobs.preview_bare_avro(stream, json.dumps(EVENT_V1), f"{root}/ck").awaitTermination()
    finally:
        conf.set("spark.driver.maxResultSize", "1g")
    assert "20000 rows" in capfd.readouterr().out


def test_samples_are_read_side_by_side(spark, monkeypatch):
    import threading

    from tidepool.sources import files

    together = threading.Barrier(4, timeout=20)
    monkeypatch.setattr(files, "sample_schema", lambda spark, path: together.wait() * 0 or T.StructType().add(path, "string"))
    report = files.sample_schema_report(spark, {f"s{i}": f"c{i}" for i in range(4)}).collect()
    assert [(r.sample_name, r.position, r.column_name) for r in report] == [(f"s{i}", 1, f"c{i}") for i in range(4)]
