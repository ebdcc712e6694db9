"""Nearest neighbours by inner product, along shifted Hilbert curves.

A Hilbert curve visits the cells of a grid so that places near each other on the curve are
near each other in space. Each of several curves orders all vectors by a projection of its
own, and the order is cut into windows of equal size. A query is compared with the window it
falls into and its neighbours on every curve; then with windows twice as far away, again and
again, until a round finds it no better neighbour or the curve ends. Clustered vectors are
done after a round or two; vectors without structure need most windows, on any method.

Queries with equal vectors are searched as one, for one neighbour more than asked for, since
each of them may find itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.tables import saved
from tallyloom.llm.texts import list_array, pick
from tallyloom.operators.ordering import number_within

CURVES = 3
AXES = 10
BITS = 6  # of each axis, so that a place on the curve fits into a long
WINDOW_ROWS = 2_048
# Windows whose queries one task compares with a window at once.
SLICE = 64


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of grid coordinates of ``bits`` bits.

    From the highest bit down, each axis turns or mirrors what lies below, as Skilling
    describes; a Gray code and interleaving the axes' bits then give the place.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    arrays = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    rows = sum(map(len, arrays))
    values = [a.flatten().to_numpy(zero_copy_only=False) for a in arrays if len(a)]
    return np.concatenate(values).reshape(rows, -1) if rows else np.zeros((0, 0))


def _places(vector: Column, largest: float, is_query: Column) -> Column:
    """The place of each vector on every curve.

    The largest inner product with a query is the smallest angle to it, once all vectors have
    got one length by a further axis; queries have nothing there.
    """

    @F.arrow_udf("array<long>")
    def places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, queries in batches:
            v = _matrix(vectors).astype(np.float64)
            query = queries.to_numpy(zero_copy_only=False)
            length = np.sqrt((v * v).sum(axis=1))
            v /= np.where(query, length, largest)[:, None]
            rest = np.where(query, 0, np.sqrt(np.clip(1 - (length / largest) ** 2, 0, None)))
            v = np.column_stack([v, rest])
            out = np.empty((len(v), CURVES), np.int64)
            for curve in range(CURVES):
                rng = np.random.default_rng(curve)
                axes = min(AXES, v.shape[1])
                turn = np.linalg.qr(rng.normal(size=(v.shape[1], axes)))[0]
                # Nearly all coordinates of a unit vector are within 4 deviations; the shift is up to one.
                spread = (v @ turn) * v.shape[1] ** 0.5 + rng.random(axes)
                cells = np.clip((spread + 4) / 9 * (1 << BITS), 0, (1 << BITS) - 1)
                out[:, curve] = hilbert_place(cells.astype(np.int64), BITS)
            yield list_array(np.full(len(v), CURVES), pa.array(out.ravel()))

    return places(vector, is_query)


def _usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v`` as doubles, for vectors with a direction."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("id", F.col("v").cast("array<double>").alias("v")).where("id IS NOT NULL")
    return rows.where(finite & F.exists("v", lambda x: x != 0))


def _compare(k: int):
    """The ``k`` best of a window's vectors for each query, if they can be among its best at all."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return schema.empty_table()
        ids, asking = (t["id"].to_numpy() for t in (vectors, queries))
        v, q = _matrix(vectors["v"]), _matrix(queries["v"])
        floor = queries["floor"].to_numpy()
        found = []
        for i in range(0, len(q), 512):
            scores = q[i : i + 512] @ v.T
            least = floor[i : i + 512]
            if len(v) > k:
                least = np.maximum(least, np.partition(scores, len(v) - k, axis=1)[:, len(v) - k])
            # A product of matrices may round each sum its own way; the exact order comes after.
            a, b = np.nonzero(scores >= least[:, None] - 1e-9 * np.abs(scores))
            found.append((a + i, b))
        a, b = (np.concatenate([f[j] for f in found]) for j in (0, 1))
        exact = np.concatenate([(q[a[i : i + 65536]] * v[b[i : i + 65536]]).sum(axis=1) for i in range(0, len(a), 65536)] or [[]])
        return pa.table([asking[a], ids[b], exact], schema=schema)

    return compare


def nearest(
    vectors: DataFrame, every: int, k: int = 20, window_rows: int = WINDOW_ROWS
) -> DataFrame:
    """The ``k`` nearest other rows of each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to the smaller
    ``vec_id``. Vectors that are null, zero, or that hold null or non-finite numbers take no part,
    nor do null ids; an empty table gives an empty one. Only vectors with equally many numbers
    have an inner product, so those of each length are searched by themselves.
    """
    points = saved(_usable(pick(vectors, id="vec_id", v="embedding")), "vectors")
    lengths = points.where(F.col("id") % every == 0).select(F.size("v").alias("n")).distinct().orderBy("n").collect()
    found = [_nearest(points.where(F.size("v") == r["n"]), every, k, window_rows) for r in lengths]
    return reduce(DataFrame.unionAll, found or [_nearest(points, every, k, window_rows)])


def _nearest(points: DataFrame, every: int, k: int, window_rows: int) -> DataFrame:
    """The search itself, among ``id`` and ``v`` of one length."""
    spark = points.sparkSession
    largest = points.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    asked = points.where(F.col("id") % every == 0)
    # One query stands for all that have its very vector.
    queries = saved(asked.groupBy("v").agg(F.min("id").alias("id")).select("id", "v"), "queries")
    wanted = k + 1
    # Of equal vectors, only the first k + 1 can be among anyone's k nearest.
    copies = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    candidates = points.withColumn("copy", copies).where(F.col("copy") <= wanted).drop("copy")
    both = candidates.withColumn("query", F.lit(False)).unionAll(queries.withColumn("query", F.lit(True)))
    placed = both.select("id", "v", "query", F.posexplode(_places(F.col("v"), (largest or 1.0) ** 0.5, F.col("query"))).alias("curve", "place"))
    ordered = number_within(placed, ["curve"], [F.col("place"), F.col("id"), F.col("query")], "nth")
    ordered = saved(ordered.withColumn("window", F.floor((F.col("nth") - 1) / window_rows)).drop("place", "nth"), "curves")
    last = ordered.agg(F.max("window")).first()[0]
    there = ordered.where(~F.col("query")).select("curve", "window", "id", "v")
    # Columns of their own, since both sides of the comparison come from one table.
    asking = ordered.where("query").select("curve", "window", "id", "v").toDF("curve", "window", "id", "v")

    schema = "query_id long, vec_id long, score double"
    best = spark.createDataFrame([], schema + ", round int, rank int")
    floors = queries.select("id", F.lit(float("-inf")).alias("floor"))
    near, far, turn = 0, 1, 0
    while last is not None and near <= last:
        steps = [s for s in range(-far, far + 1) if abs(s) >= near]
        slices = -(-len(steps) // SLICE)
        step = F.posexplode(F.array(*map(F.lit, steps))).alias("i", "step")
        visits = asking.join(floors, "id").select("id", "v", "floor", "curve", "window", step)
        visits = visits.withColumn("window", F.col("window") + F.col("step")).withColumn("slice", F.floor(F.col("i") / SLICE))
        visits = visits.where(F.col("window").between(0, last)).drop("i", "step")
        windows = there.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
        keys = ("curve", "window", "slice")
        found = windows.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(_compare(wanted), schema)
        merged = best.drop("rank").unionAll(found.withColumn("round", F.lit(turn)))
        merged = merged.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.min("round").alias("round"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = saved(
            merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted), "nearest"
        )
        # Who has found a better neighbour in this round, or too few so far, looks further.
        state = best.groupBy("query_id").agg(
            F.max("round").alias("latest"), F.count("*").alias("n"), F.min("score").alias("lowest")
        )
        state = queries.select(F.col("id").alias("query_id")).join(state, "query_id", "left")
        few = F.coalesce(F.col("n"), F.lit(0)) < wanted
        floors = state.where(few | (F.col("latest") == turn)).select(
            F.col("query_id").alias("id"), F.when(few, float("-inf")).otherwise(F.col("lowest")).alias("floor")
        )
        if floors.isEmpty():
            break
        near, far, turn = far + 1, 2 * far + 1, turn + 1
    found = best.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    found = queries.join(found, queries["id"] == found["query_id"]).select("v", "found")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, k)
    answers = asked.join(found, "v").select(F.col("id").alias("query_id"), F.posexplode(others).alias("nth", "near"))
    return answers.select("query_id", (F.col("nth") + 1).alias("rank"), "near.vec_id", "near.score")


def run_find_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector among all vectors."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every=20)
