"""Daily figures that are published every night and restated when late hits change them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_date
from tidepool.operators.hit_log import cents, unique_hits
from tidepool.streaming.tables import create_table

FIGURES = "day date, revision int, n_hits bigint, n_visitors bigint, revenue_cents bigint, published_on date"


def revisions(hits: DataFrame) -> DataFrame:
    """Every revision of every day's figures: one for each date on which hits of the day arrived.

    Hits are summed per day, arrival date and visitor first; the running totals then see one
    row per day and arrival date.
    """
    rows = unique_hits(hits, "visitor_id", "server_time", "ingested_at", "revenue")
    arrived = (rows.groupBy(utc_date("server_time").alias("day"), utc_date("ingested_at").alias("published_on"), "visitor_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("revenue"))).alias("cents")))
    first = F.row_number().over(Window.partitionBy("day", "visitor_id").orderBy("published_on")) == 1
    nightly = (arrived.withColumn("new", first.cast("int")).groupBy("day", "published_on")
               .agg(*[F.sum(c).alias(c) for c in ("n", "new", "cents")]))
    order = Window.partitionBy("day").orderBy("published_on")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return nightly.select("day", F.row_number().over(order).alias("revision"), F.sum("n").over(so_far).alias("n_hits"),
                          F.sum("new").over(so_far).alias("n_visitors"),
                          F.coalesce(F.sum("cents").over(so_far), F.lit(0)).cast("bigint").alias("revenue_cents"), "published_on")


def publish(spark: SparkSession, hits: DataFrame, figures: str, until: date, location: str | None = None) -> None:
    """Append to ``figures`` what the nights after its last one, up to ``until``, have to publish.

    Only days that got hits since then are computed.  Rows published earlier stay as they are,
    and a night that is run again adds nothing.  One run can catch up on many nights.
    """
    arrival = utc_date("ingested_at")
    create_table(spark, figures, spark.createDataFrame([], FIGURES).schema, location=location, partition_by=("published_on",))
    last = spark.table(figures).agg(F.max("published_on")).first()[0]
    unpublished = arrival > F.lit(last) if last else F.lit(True)
    known = hits.where(arrival <= F.lit(until)).withColumn("_day", utc_date("server_time"))
    changed = known.where(unpublished).select("_day").distinct()
    new = revisions(known.join(changed, "_day", "left_semi"))
    if last:
        new = new.where(F.col("published_on") > F.lit(last))
    # One write for all nights: its files are committed together, after the last task.
    new.select(*spark.table(figures).columns).hint("rebalance", "published_on").write.insertInto(figures)
    spark.catalog.refreshTable(figures)
