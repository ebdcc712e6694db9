"""Removing long passages that occur more than once in a corpus, by prefix-free parsing.

A byte goes if some string of LENGTH bytes covers it that also begins anywhere else. A suffix
array of the corpus would put equal strings side by side, but takes a row for each byte. So
texts are parsed into phrases first. A phrase begins at a *trigger*: where a rolling hash is
lowest among the REACH places from some string's start on. Each string falls to the phrase
that its own start points to, so equal strings have the same bytes before and after their triggers.

The *dictionary* holds each distinct phrase once, with all bytes that its strings cover (its
*hull*), and the *parse* says where each occurs. Most phrases are settled by counting them: where
the bytes that all strings of a phrase share (its *core*) occur once, nothing repeats; where they
always occur in the same hull, everything does. Only where one core has several hulls, such as at
the ends of a copied passage, is the order of strings needed. It is put together from two smaller
ones: that of the ends of phrases before the trigger, and that of what the parse goes on with after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.tables import saved
from tallyloom.llm.texts import in_chunks, list_array, pick

LENGTH = 400
REACH = 256  # bytes in which a phrase must begin
GRAM = 8
# Hulls that one task compares at once. Cores with more of them are compared by Spark, in rows.
HULLS_AT_ONCE = 10_000
# Bytes of a text that are parsed at once.
STRETCH = 1_000_000
# Fewer than this many keys can each have more than one in FREQUENT of all rows.
FREQUENT = 200

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class HashedBytes:
    """Bytes of which any part of GRAM bytes or more can be hashed at once, wherever it stands."""

    def __init__(self, data: bytes):
        n = max(0, len(data) - GRAM + 1)
        grams = np.ndarray(n, "<u8", data, strides=(1,)) if n else np.zeros(0, "<u8")
        self.grams = _mixed(grams)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.grams * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = _INVERSE
        self.shift = np.cumprod(powers)

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end - GRAM + 1] - self.sums[start]) * self.shift[start]).view(np.int64)


def phrases(data: HashedBytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrase that each string of LENGTH bytes falls to, for texts at ``starts``.

    Returns per phrase: its text, the first of its strings' places, their number, and where
    the phrase begins.
    """
    order = (data.grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(data.grams), dtype=np.uint64)
    rows = -(-(len(order) + REACH) // REACH)
    padded = np.full(rows * REACH, np.iinfo(np.uint64).max)
    padded[: len(order)] = order
    blocks = padded.reshape(rows, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    counts = np.clip(sizes - LENGTH + 1, 0, None)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts - starts, counts)
    lowest = np.minimum(behind[at], ahead[at + REACH - 1]) & np.uint64(0xFFFFFFFF)
    new = np.flatnonzero(np.diff(lowest.astype(np.int64), prepend=-1) | np.diff(text, prepend=-1))
    return text[new], at[new], np.diff(new, append=len(at)), lowest[new].astype(np.int64)


def _stretches(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in parts of bounded size, with each part's text and place there.

    Parts of a text overlap so that each string of LENGTH bytes lies in exactly one.
    """
    owners, places, parts, size = [], [], [], 0
    for owner, text in enumerate(texts):
        for place in range(0, len(text) - LENGTH + 1, STRETCH):
            owners.append(owner)
            places.append(place)
            parts.append(text[place : place + STRETCH + LENGTH - 1])
            size += len(parts[-1])
            if size >= STRETCH:
                yield owners, places, parts
                owners, places, parts, size = [], [], [], 0
    if parts:
        yield owners, places, parts


def _parsed(text: Column) -> Column:
    """The phrases of each text: core, hull, place of the first string, bytes from there to the trigger, number of strings."""
    fields = [("core", pa.int64()), ("hull", pa.int64()), ("first", pa.int32()), ("lead", pa.int32()), ("n", pa.int32())]

    @F.arrow_udf("array<struct<core: long, hull: long, first: int, lead: int, n: int>>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, columns = [np.zeros(1, np.int64)], []
            for texts in in_chunks(batch):
                count = np.zeros(len(texts), np.int64)
                for owners, places, parts in _stretches([text.encode() for text in texts]):
                    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
                    starts = np.cumsum(sizes) - sizes
                    data = HashedBytes(b"".join(parts))
                    part, first, n, trigger = phrases(data, starts, sizes)
                    core = data.part(trigger, trigger + LENGTH - REACH + 1)
                    hull = data.part(first, first + n - 1 + LENGTH)
                    columns.append((core, hull, first - starts[part] + np.array(places)[part], trigger - first, n))
                    count += np.bincount(np.array(owners)[part], minlength=len(texts))
                counts.append(count)
            offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
            values = [
                pa.array(np.concatenate([c[i] for c in columns] or [[]]).astype(np.int64)).cast(kind)
                for i, (_, kind) in enumerate(fields)
            ]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, [name for name, _ in fields]))

    return parse(text)


def _string_places(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of strings of LENGTH bytes in each part; for each string, its part and place there."""
    counts = np.fromiter(map(len, parts), np.int64, len(parts)) - LENGTH + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    return counts, owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def alike(contexts: list[bytes], depths: np.ndarray) -> np.ndarray:
    """For each context and depth, the rank of the first context that begins with the same bytes.

    Contexts are put in alphabetical order; those that share a beginning then stand together.
    """
    width = max(int(depths.max()), 1)
    rows = np.frombuffer(b"".join(c[:width].ljust(width, b"\0") for c in contexts), f"S{width}")
    order = np.argsort(rows, kind="stable")
    letters = rows[order].view(np.uint8).reshape(-1, width)
    differ = letters[1:] != letters[:-1]
    shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    ranks = np.arange(len(rows), dtype=np.int32)[:, None]
    out = np.empty((len(rows), len(depths)), np.int32)
    out[order] = np.maximum.accumulate(np.where(shared[:, None] < depths, ranks, np.int32(0)), axis=0)
    return out


def _compare(hulls: pa.Table) -> pa.Table:
    """Runs of strings that occur in another hull of the same core, or in a hull seen twice."""
    parts, lead = hulls["part"].to_pylist(), hulls["lead"].to_numpy()
    counts, owner, place = _string_places(parts)
    steps = np.arange(REACH)
    # Strings are equal if their phrases end alike before the trigger and the parse goes on alike after it.
    endings = alike([part[:n][::-1] for part, n in zip(parts, lead)], steps)
    followers = alike([part[n:] for part, n in zip(parts, lead)], LENGTH - steps)
    before = lead[owner] - place
    rank = (endings[owner, before].astype(np.int64) * len(parts) + followers[owner, before]) * REACH + before
    _, same, times = np.unique(rank, return_inverse=True, return_counts=True)
    repeated = (times[same] > 1) | (hulls["times"].to_numpy() > 1)[owner]
    new = np.flatnonzero((np.diff(repeated, prepend=False)) | (place == 0))
    ends = np.append(new[1:], len(owner))
    keep = repeated[new]
    new, ends = new[keep], ends[keep]
    found = hulls.select(["core", "hull", "times"]).take(pa.array(owner[new]))
    return found.append_column("skip", pa.array(place[new], pa.int32())).append_column("run", pa.array(ends - new, pa.int32()))


def _compare_in_rows(hulls: DataFrame) -> DataFrame:
    """The same for cores with very many hulls: a row for each string, counted by Spark."""

    @F.arrow_udf("array<long>")
    def strings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = batch.to_pylist()
            counts, owner, place = _string_places(parts)
            at = place + np.cumsum([0, *map(len, parts)])[owner]
            yield list_array(counts, pa.array(HashedBytes(b"".join(parts)).part(at, at + LENGTH)))

    rows = saved(hulls.select("core", "hull", "times", F.posexplode(strings("part")).alias("skip", "string")), "strings")
    count = rows.groupBy("core", "string").agg(F.count("*").alias("hulls"), F.max("times").alias("most"))
    again = count.where("hulls > 1 OR most > 1").select("core", "string")
    return rows.join(again, ["core", "string"]).select("core", "hull", "times", "skip", F.lit(1).alias("run"))


def _join_counted(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """``rows`` joined with ``keys``, whose ``times`` says how many of the ``total`` rows have each key.

    Keys of a large share of all rows go to every executor, so that no task gets all rows of one.
    """
    often = keys.where(F.col("times") * FREQUENT > total).drop("times")
    seldom = keys.where(F.col("times") * FREQUENT <= total).drop("times")
    others = rows.join(F.broadcast(often.select(on).distinct()), on, "left_anti")
    return rows.join(F.broadcast(often), on).unionAll(others.join(seldom, on))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and ``end`` (bytes) of what repeats; spans may overlap."""
    rows = pick(docs, doc_id="doc_id", text="text")
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    found = saved(rows.select(*key, F.inline(_parsed(F.col("text")))), "phrases")
    total = found.count()
    cores = found.groupBy("core").agg(
        F.count("*").alias("times"), (F.min("hull") == F.max("hull")).alias("alike")
    )
    cores = saved(cores.where("times > 1"), "shared-cores")
    shared = saved(_join_counted(found, cores, ["core"], total), "shared-phrases")
    whole = shared.where("alike").select("doc_id", "text_hash", "first", F.lit(0).alias("skip"), F.col("n").alias("run"))

    unlike = shared.where("NOT alike")
    hulls = unlike.groupBy("core", "hull").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_hash", "first", "lead", "n")).alias("one")
    )
    hulls = hulls.select("core", "hull", "times", "one.*")
    texts = rows.select(F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"), F.col("text").cast("binary").alias("text"))
    same = texts["own_id"].eqNullSafe(hulls["doc_id"]) & (texts["own_hash"] == hulls["text_hash"])
    part = F.substring("text", F.col("first") + 1, F.col("n") + LENGTH - 1).alias("part")
    parts = saved(texts.join(hulls, same).select("core", "hull", "times", "lead", part), "hulls").dropDuplicates(["core", "hull"])
    crowded = saved(hulls.groupBy("core").count().where(F.col("count") > HULLS_AT_ONCE).select("core"), "crowded-cores")
    usual = parts.join(crowded, "core", "left_anti")
    buckets = max(1, parts.count() // (HULLS_AT_ONCE // 4))
    compared = (
        usual.groupBy(F.pmod(F.xxhash64("core"), F.lit(buckets)).alias("bucket"))
        .applyInArrow(_compare, "core long, hull long, times long, skip int, run int")
    )
    if not crowded.isEmpty():
        compared = compared.unionAll(_compare_in_rows(parts.join(crowded, "core", "left_semi")))
    partly = _join_counted(unlike, saved(compared, "repeated-strings"), ["core", "hull"], total)
    partly = partly.select("doc_id", "text_hash", "first", "skip", "run")
    start = F.col("first") + F.col("skip")
    return whole.unionAll(partly).select(
        "doc_id", "text_hash", start.alias("start"), (start + F.col("run") - 1 + LENGTH).alias("end")
    )


def _without(text: Column, starts: Column, ends: Column) -> Column:
    """``struct<kept, n_spans>``: the bytes outside all spans, and the number of removed runs."""

    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts, ends in batches:
            kept, runs = [], []
            for text, start, end in zip(texts, starts, ends):
                data = (text.as_py() or "").encode()
                if start.is_valid and len(start.values):
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, start.values.to_numpy(), 1)
                    np.add.at(depth, end.values.to_numpy(), -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    runs.append(int(np.count_nonzero(np.diff(gone, prepend=False) & gone)))
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                else:
                    runs.append(0)
                kept.append(data)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])

    return remove(text, starts, ends)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_spans`` and ``kept`` of every row of ``docs``.

    ``kept`` holds the bytes that no repeated string covers, and ``n_spans`` counts the runs
    of bytes removed. Repeated rows are texts of their own and so repeat each other; a null
    text counts as empty; an empty table gives an empty one.
    """
    rows = pick(docs, doc_id="doc_id", text="text")
    spans = repeated_spans(docs).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.toDF("own_id", "own_hash", "spans")
    same = rows["doc_id"].eqNullSafe(spans["own_id"]) & (F.xxhash64(rows["text"]) == spans["own_hash"])
    cut = _without(F.col("text"), F.col("spans.start"), F.col("spans.end"))
    out = rows.join(spans, same, "left").select("doc_id", F.octet_length("text").alias("size"), cut.alias("cut"))
    return out.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_bytes"), "cut.n_spans", "cut.kept")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their passages of 400 bytes or more that occur elsewhere."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
