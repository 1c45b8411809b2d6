"""Quality classifier trained on two views of a document.

One classifier sees only the text, the other only the metadata.  In every round each of
them labels the unlabelled documents it is sure about for the other one.  At the end both
are calibrated and weighed on labelled documents that neither was trained on, so a view
that says nothing about quality gets no weight.

Both views of every document are computed once.  In each round all unlabelled documents are
scored; training reads a bounded sample of the labelled ones and of those that a view is sure of.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from tidepool.session import written

#: Documents that a view is trained on: so many labelled ones, and so many that the other view labelled.
SAMPLE = 10_000
ROUNDS = 3
SURE = 0.98
KEEP = 0.5
_BUCKETS = 32
#: Weight of the penalty on squared coefficients.
_RIDGE = 1.0


def text_view(text: str | None) -> list[float]:
    """What a text consists of: shares of its bytes, and how far words, pairs and lines repeat."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.sqrt(np.r_[counts[:128], counts[128:].sum()] / max(1, len(raw)))
    pairs = Counter(zip(words, words[1:]))
    repeats = [1 - len(set(x)) / len(x) if x else 0.0 for x in (words, lines)]
    return [*shares.tolist(), *repeats, 1 - len(pairs) / max(1, len(words) - 1) if pairs else 0.0,
            sum(n for (a, b), n in pairs.items() if a == b) / max(1, len(words)),
            sum(map(bytes.isupper, words)) / max(1, len(words)), math.log1p(len(words)) / 10]


def metadata_view(row: tuple) -> list[float]:
    """Metadata as hashed categories and logarithms of numbers; null is a category of its own."""
    out = [0.0] * (_BUCKETS + len(row))
    for i, value in enumerate(row):
        if isinstance(value, (int, float)) and math.isfinite(value):
            out[_BUCKETS + i] = math.copysign(math.log1p(abs(value)), value) / 10
        else:
            out[crc32(f"{i}={value}".encode()) % _BUCKETS] = 1.0
    return out


def logistic(features: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression, intercept last, by Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    penalty = np.full(x.shape[1], _RIDGE)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(score: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def linear(features: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Scores of a linear model with its intercept last."""
    return features @ w[:-1] + w[-1]


@dataclass(frozen=True)
class Model:
    """Coefficients of both views and of the model that combines their scores."""

    views: tuple[np.ndarray, np.ndarray]
    combined: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality by text, by metadata and by both, as columns."""
        scores = np.c_[linear(text, self.views[0]), linear(metadata, self.views[1])]
        return probability(np.c_[scores, linear(np.clip(scores, -30, 30), self.combined)])


#: Labels documents by one view, and returns the other view and the labels of those it is sure about.
Teacher = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, teach: Teacher, rounds: int = ROUNDS) -> Model:
    """Train on two views of labelled documents, and on what each view teaches the other.

    Every fifth document of each class is held back for calibration.  Without documents of
    both classes in either part, every document is as likely good as not.
    """
    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    if min(map(len, classes)) < 2:
        return Model(tuple(np.zeros(v.shape[1] + 1) for v in views), np.zeros(3))
    held = np.concatenate([c[::5] for c in classes])
    known = np.setdiff1d(np.arange(len(labels)), held)
    taught = [(v[:0], labels[:0]) for v in views]
    train = lambda: [logistic(np.r_[v[known], more], np.r_[labels[known], guessed]) for v, (more, guessed) in zip(views, taught)]
    for _ in range(rounds):
        models = train()
        taught = [teach(1, models[1]), teach(0, models[0])]
    models = train()
    scores = np.clip(np.c_[linear(views[0][held], models[0]), linear(views[1][held], models[1])], -30, 30)
    return Model((models[0], models[1]), logistic(scores, labels[held]))


@F.arrow_udf(ArrayType(FloatType()))
def text_features(texts: pa.Array) -> pa.Array:
    """The text view of each document."""
    return pa.array([text_view(t.as_py()) for t in texts], pa.list_(pa.float32()))


@F.arrow_udf(ArrayType(FloatType()))
def metadata_features(described: pa.Array) -> pa.Array:
    """The metadata view of each document."""
    return pa.array([metadata_view(tuple(m.as_py().values())) for m in described], pa.list_(pa.float32()))


def matrix(rows: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(float) if len(rows) else np.zeros((0, 1))


VIEWS = ("text_view", "metadata_view")


def with_views(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, metadata: list[str], label_col: str) -> DataFrame:
    """Both views of every document, with its ``id`` and ``label``."""
    known = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(label_col).cast("double").alias("label")))
    views = docs.select(F.col(id_col).alias("id"), text_features(text_col).alias(VIEWS[0]), metadata_features(F.struct(*metadata)).alias(VIEWS[1]))
    return written(views.join(known, "id", "left"))


def _sample(rows: DataFrame, size: int) -> pa.Table:
    """At most ``size`` rows, chosen by a hash of their ids."""
    return rows.orderBy(F.xxhash64("id"), "id").limit(size).drop("id").toArrow().combine_chunks()


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    metadata: tuple[str, ...] = ("lang", "source", "n_chars"), label_col: str = "quality",
                    sample: int = SAMPLE, keep: float = KEEP, sure: float = SURE) -> DataFrame:
    """One row per document: id, ``text_score``, ``metadata_score``, ``score`` and ``kept``.

    Scores are probabilities of good quality; documents of at least ``keep`` are kept.  Null
    and empty texts are scored like any other, repeated rows each.  ``labels`` holds 0 or 1
    for some ids; of several labels of an id the highest counts.
    """
    rows = with_views(docs, labels, id_col, text_col, list(metadata), label_col)
    free = rows.where("label is null and id is not null")

    def teach(teacher: int, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probably_good = F.arrow_udf(lambda view: pa.array(probability(linear(matrix(view), model))), DoubleType())
        scored = free.select("id", VIEWS[1 - teacher], probably_good(VIEWS[teacher]).alias("p"))
        certain = _sample(scored.where((F.col("p") >= sure) | (F.col("p") <= 1 - sure)), sample)
        if not len(certain):
            return np.zeros((0, sizes[1 - teacher])), np.zeros(0)
        return matrix(certain[VIEWS[1 - teacher]].combine_chunks()), (certain["p"].to_numpy() > 0.5).astype(float)

    known = _sample(rows.where("label is not null").select("id", *VIEWS, "label"), sample)
    sizes = len(text_view(None)), _BUCKETS + len(metadata)
    views = tuple(matrix(known[name].combine_chunks()) if len(known) else np.zeros((0, size)) for name, size in zip(VIEWS, sizes))
    model = co_train(views, known["label"].to_numpy().astype(float), teach)
    names = ("text_score", "metadata_score", "score")
    scores = F.arrow_udf(lambda text, other: pa.array(list(model.score(matrix(text), matrix(other))), pa.list_(pa.float64())), ArrayType(DoubleType()))
    scored = rows.select(F.col("id").alias(id_col), scores(*VIEWS).alias("_scores"))
    return scored.select(id_col, *[F.col("_scores")[i].alias(name) for i, name in enumerate(names)],
                         (F.col("_scores")[2] >= keep).alias("kept"))
