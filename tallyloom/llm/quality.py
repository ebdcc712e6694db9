"""A quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: unlabelled text is a mix of good and bad, with a known share
of good. Taking the good documents' part of the loss out of the unlabelled loss leaves an
unbiased estimate of the bad ones' loss; where that estimate turns negative, the model has
begun to memorize, so it counts as zero and its gradient is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.texts import in_chunks, pick

SAMPLE_ROWS = 20_000
STEPS = 600
HIDDEN = 16


def text_features(text: str) -> np.ndarray:
    """What a text looks like: shares of bytes, and how long, varied and repetitive its words are."""
    data = text.encode()
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data)))
    words, lines = data.split(), data.splitlines()
    n = max(1, len(words))
    more = [
        len(set(words)) / n,
        n / max(1, len(set(words))) / n**0.5,
        len(set(lines)) / max(1, len(lines)),
        len(data) / n / 10,
        np.log1p(n) / 10,
        sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalpha, words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
    ]
    return np.append(shares, more).astype(np.float32)


class QualityModel:
    """One hidden layer over standardized features; without layers, every score is 0.5."""

    def __init__(self, mean=None, scale=None, layers=None):
        self.mean, self.scale, self.layers = mean, scale, layers

    def score(self, features: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(features), 0.5)
        return 1 / (1 + np.exp(-_forward((features - self.mean) / self.scale, self.layers)[1]))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    w, b, v, c = layers
    hidden = np.tanh(x @ w + b)
    return hidden, np.clip(hidden @ v + c, -30, 30)


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative risk; ``prior`` is the share of good documents in ``unlabelled``."""
    if not len(good) or not len(unlabelled) or not 0 < prior < 1:
        return QualityModel()
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    x = np.concatenate([good, unlabelled])
    x = (x - mean) / scale
    n, m = len(good), len(unlabelled)
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ]
    layers = [p.astype(np.float32) for p in layers]
    first = [np.zeros_like(p) for p in layers]
    second = [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        hidden, logits = _forward(x, layers)
        p = 1 / (1 + np.exp(-logits))
        # Logistic losses: -log p for good, -log(1 - p) for bad.
        as_bad = np.logaddexp(0, logits)
        bad_risk = as_bad[n:].mean() - prior * as_bad[:n].mean()
        slope = np.concatenate([np.full(n, -prior / n), np.full(m, 1 / m)]) * p
        if bad_risk < 0:
            slope = -slope
        else:
            slope[:n] += prior / n * (p[:n] - 1)
        slope = slope.astype(np.float32)
        back = np.outer(slope, layers[2]) * (1 - hidden**2)
        gradients = [x.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
        for p_, g, a, b in zip(layers, gradients, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p_ -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return QualityModel(mean, scale, layers)


def _features(text: Column) -> Column:
    @F.arrow_udf("binary")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [text_features(text).tobytes() for texts in in_chunks(batch) for text in texts], pa.binary()
            )

    return features(text)


def _sample(docs: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of at most ``rows`` documents: those of ``ids`` that come first by a hash."""
    # The list of ids has at most `rows` entries, so it can go to every executor.
    chosen = ids.where("id IS NOT NULL").distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
    found = docs.join(F.broadcast(chosen), "id", "left_semi").select(_features(F.col("text")).alias("x")).limit(2 * rows)
    table = found.toArrow()["x"]
    size = len(text_features(""))
    return np.frombuffer(b"".join(table.to_pylist()), np.float32).reshape(-1, size)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) and the texts of ``docs``.

    Uses at most ``sample_rows`` good documents and as many of any kind. The share of good
    ones is estimated from the labels. With no good or no bad label there is nothing to learn.
    """
    texts = pick(docs, id="doc_id", text="text")
    known = pick(labels, id="doc_id", quality="quality").where("id IS NOT NULL AND quality IS NOT NULL")
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not prior or prior >= 1:
        return QualityModel()
    good = _sample(texts, known.where("quality = 1").select("id"), sample_rows)
    return fit(good, _sample(texts, texts.select("id"), sample_rows), prior)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The chance that a text is good, from its whole length; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            features = [text_features(text) for texts in in_chunks(batch) for text in texts]
            scores = shared.value.score(np.stack(features)) if features else []
            yield pa.array(scores, pa.float64())

    return score(text)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of the held-out third."""
    docs = pick(spark.read.parquet(f"{data_dir}/documents.parquet"), doc_id="doc_id", text="text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(~_held_out()))
    scored = docs.select(
        "doc_id", _held_out().alias("held_out"), quality_score(spark, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
