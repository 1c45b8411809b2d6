"""Bounce prediction from a visit's entry hit, with Spark ML.

Features come only from the entry hit itself (never from session fields, which would
leak the label): page section and depth, query string, referrer kind and host, device,
country, event type, and hour and weekday of the visit.  Categorical features are
indexed and one-hot encoded, then a logistic regression is fitted; training and scoring
are distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.utc import utc_hour_of_day, utc_weekday
from tidepool.operators.hit_log import event_type

CATEGORICAL = ("section", "leaf", "referrer_kind", "referrer_host", "device", "country",
               "event_type", "hour", "weekday")
NUMERIC = ("depth", "has_query", "url_length")


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[a-zA-Z]+://[^/?#]*(/[^?#]*)?", 1)


def entry_features(hits: DataFrame, site_prefix: str) -> DataFrame:
    """Feature columns of entry hits, derived from the hit row only."""
    url = F.col("event_url")
    path = _path(url)
    ref = F.col("referrer_url")
    return hits.select(
        "hit_id",
        F.coalesce(F.regexp_extract(path, r"^/([^/]*)", 1), F.lit("")).alias("section"),
        F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"[-_]?\d+$", "").alias("leaf"),
        (F.size(F.split(path, "/")) - 1).cast("double").alias("depth"),
        F.when(url.contains("?"), 1.0).otherwise(0.0).alias("has_query"),
        F.log1p(F.length(url)).alias("url_length"),
        (F.when(ref.isNull(), "none").when(ref.startswith(site_prefix), "internal")
         .otherwise("external")).alias("referrer_kind"),
        F.coalesce(F.regexp_extract(ref, r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("none"))
        .alias("referrer_host"),
        F.coalesce("device", F.lit("unknown")).alias("device"),
        F.coalesce("country", F.lit("unknown")).alias("country"),
        F.coalesce(event_type(F.col("event_type__label")), F.lit("unknown")).alias("event_type"),
        utc_hour_of_day("server_time").cast("string").alias("hour"),
        utc_weekday("server_time").cast("string").alias("weekday"),
    )


def bounce_model(train: DataFrame, label: str = "label") -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=indexers + [encoder, assembler, lr]).fit(train)


def score_bounces(train_hits: DataFrame, test_hits: DataFrame, site_prefix: str) -> DataFrame:
    """Fit on labelled entry hits (``is_bounce``), score others: hit_id, p_bounce in [0, 1]."""
    train = (entry_features(train_hits, site_prefix)
             .join(train_hits.select("hit_id", F.col("is_bounce").cast("double").alias("label")),
                   "hit_id"))
    model = bounce_model(train)
    scored = model.transform(entry_features(test_hits, site_prefix))
    return scored.select("hit_id", vector_to_array("probability")[1].alias("p_bounce"))
