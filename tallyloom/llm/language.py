"""Language identification by a small convolutional network over bytes.

A filter of width k adds up one weight for each of k neighbouring bytes; the network keeps
each filter's largest sum over a window of text and weighs those per language. Texts are cut
into windows of fixed length, and a text's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.tables import saved
from tallyloom.llm.texts import in_chunks, pick

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOWS_AT_ONCE = 256
# Labelled texts of each language that the network learns from, and labelled windows of all of these.
SAMPLE_PER_LANGUAGE = 1_000
WINDOWS_PER_LANGUAGE = 4_000
UNKNOWN = "und"


def windows_of(text: str) -> np.ndarray:
    """The bytes of a text in rows of WINDOW, the last one filled up with zeros."""
    data = text.encode()
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Filters of several widths, max pooling, and a softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (k, 256, FILTERS)).astype(np.float32) for k in WIDTHS]
        size = FILTERS * len(WIDTHS)
        self.weights = rng.normal(0, size**-0.5, (size, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest sum in each window and, if asked for, where it begins."""
        best, at = [], []
        for table in self.filters:
            span = WINDOW - len(table) + 1
            sums = np.take(table[0], windows[:, :span], axis=0)
            for i in range(1, len(table)):
                sums += np.take(table[i], windows[:, i : i + span], axis=0)
            best.append(sums.max(axis=1))
            if places:
                at.append(sums.argmax(axis=1))
        return np.concatenate(best, 1), np.concatenate(at, 1) if places else None

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [windows[i : i + WINDOWS_AT_ONCE] for i in range(0, len(windows), WINDOWS_AT_ONCE)]
        return np.concatenate([_softmax(self.pooled(p)[0] @ self.weights + self.bias) for p in parts])

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64) -> None:
        """Adam on the cross entropy, each language weighing the same."""
        rng = np.random.default_rng(1)
        share = np.bincount(labels, minlength=len(self.languages)).clip(1)
        weight = (len(labels) / len(self.languages) / share).astype(np.float32)
        values = [*self.filters, self.weights, self.bias]
        first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, epochs * -(-len(windows) // batch) + 1):
            rows = rng.integers(0, len(windows), batch)
            x, y = windows[rows], labels[rows]
            best, at = self.pooled(x, places=True)
            slope = _softmax(best @ self.weights + self.bias)
            slope[np.arange(batch), y] -= 1
            slope *= weight[y][:, None] / batch
            back = slope @ self.weights.T
            gradients = []
            for w, table in enumerate(self.filters):
                own = slice(w * FILTERS, (w + 1) * FILTERS)
                gradient = np.zeros_like(table)
                for i in range(len(table)):
                    seen = np.take_along_axis(x, at[:, own] + i, axis=1)
                    np.add.at(gradient[i], (seen, np.arange(FILTERS)[None, :]), back[:, own])
                gradients.append(gradient)
            gradients += [best.T @ slope, slope.sum(0)]
            for v, g, a, b in zip(values, gradients, first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                v -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` different ``key``s of each ``lang``, those that come first by hash.

    Languages may differ in size by any factor. So a share of each that should hold twice as many
    rows as needed is taken first, and only hashes of these are ranked.
    """
    hashed = rows.withColumn("hash", F.xxhash64(key))
    # One row for each language; the network has a place for each of them, too.
    sizes = hashed.groupBy("lang").agg(F.count("*").alias("size"))
    share = F.pmod("hash", F.lit(1_000_003)) * F.col("size") < F.lit(2 * most * 1_000_003)
    few = hashed.join(F.broadcast(sizes), "lang").where(share).drop("size")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = few.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= most).drop("rank")
    return few.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).drop("hash")


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from rows with ``text`` and ``lang``; None if there are none.

    Takes at most ``per_language`` texts of each language and, from all windows of their whole
    texts, at most WINDOWS_PER_LANGUAGE. Repeated texts count once, null and letterless ones
    not at all, and further columns are ignored, whatever their names.
    """
    texts = pick(docs, text="text", lang="lang").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")

    @F.arrow_udf("array<binary>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            windows = [[w.tobytes() for w in windows_of(text.as_py())] for text in batch]
            yield pa.array(windows, pa.list_(pa.binary()))

    windows = saved(
        _sample(texts, F.col("text"), per_language).select("lang", F.explode(cut(F.col("text"))).alias("window")), "windows"
    )
    rows = _sample(windows, F.col("window"), WINDOWS_PER_LANGUAGE).orderBy("lang", "window").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    windows = np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW)
    network = ByteNetwork(languages)
    network.fit(windows, np.array([languages.index(r["lang"]) for r in rows]))
    return network


def predict_language(spark: SparkSession, text: Column, network: ByteNetwork | None) -> Column:
    """``struct<lang, score>``: the likeliest language and its probability.

    ``und`` with score 0 for a text that is null or has no letter, or if nothing was learned.
    Each row is judged by its own whole text, so repeated rows get the same answer.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = [], []
            for texts in in_chunks(batch):
                windows = [windows_of(text) for text in texts]
                begins = np.cumsum([0, *map(len, windows[:-1])])
                chances = shared.value.probabilities(np.concatenate(windows)).astype(np.float64)
                mean = np.add.reduceat(chances, begins) / np.array([[len(w)] for w in windows])
                langs += [shared.value.languages[i] for i in mean.argmax(axis=1)]
                scores += mean.max(axis=1).clip(0, 1).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def run_identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    docs = pick(spark.read.parquet(f"{data_dir}/documents.parquet"), doc_id="doc_id", text="text", lang="lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    network = train(docs.where(part != 2))
    found = docs.select(
        "doc_id",
        F.coalesce(part == 2, F.lit(False)).alias("held_out"),
        predict_language(spark, F.col("text"), network).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
