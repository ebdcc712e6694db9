"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The largest inner products are found exactly, without scoring all pairs. Anchors that point
the same way form a cluster. Every cluster sorts the candidates once by an upper bound of
their score with any of its members: the angle to a member is at least the angle to the
cluster's centre less the cluster's own. All members walk down that one list, and each
leaves it when the bound says that nothing further down can still be among its results.

Spark deals anchors and candidates out to blocks of bounded size and compares each pair of
blocks in a group of its own, so a label or a vector that a large part of the table shares
needs no larger task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.tables import saved
from tallyloom.llm.texts import pick

ANCHORS_AT_ONCE = 1_024
CANDIDATES_AT_ONCE = 16_384
CLUSTERS = 16  # in each block of anchors
STEP = 512  # candidates of the shared list that members score at once
# Inner products of whole numbers are exact in double precision up to here.
EXACT = 2.0**53


def usable_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``v``, the components times ``scale`` rounded down.

    Of rows with one id, the smallest by label and vector counts.
    """
    rows = pick(vectors, id="vec_id", v="embedding", label="label")
    rows = rows.select("id", "label", F.col("v").cast("array<double>").alias("v")).where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = rows.withColumn("v", whole).where(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) < EXACT)
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _directions(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' lengths, and the vectors at length 1; zeros stay."""
    length = np.sqrt((v * v).sum(axis=1))
    return length, v / np.where(length > 0, length, 1)[:, None]


def _clusters(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres, and the cluster of each vector, by a few rounds of spherical k-means."""
    centres = directions[np.linspace(0, len(directions) - 1, min(CLUSTERS, len(directions))).astype(int)]
    for _ in range(5):
        own = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        length, sums = _directions(sums)
        centres = np.where(length[:, None] > 0, sums, centres)
    return centres, (directions @ centres.T).argmax(axis=1)


def _angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def _walk(k: int, same_label: bool):
    """For each request, its first ``k`` rows of one block: highest scores first, then smallest ids.

    A request has an anchor and the scores ``low`` to ``high`` that it allows.
    """
    schema = pa.schema([("request", pa.int64()), ("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def walk(requests: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(requests) or not len(candidates):
            return schema.empty_table()
        asking, numbers = requests["id"].to_numpy(), requests["request"].to_numpy()
        low, high = (requests[c].to_numpy().astype(float) for c in ("low", "high"))
        q, q_label = _matrix(requests["v"]), requests["label"].to_numpy()
        ids, v, v_label = candidates["id"].to_numpy(), _matrix(candidates["v"]), candidates["label"].to_numpy()
        (q_length, q_way), (v_length, v_way) = _directions(q), _directions(v)
        centres, cluster = _clusters(q_way)
        found = []
        for c, centre in enumerate(centres):
            members = np.flatnonzero(cluster == c)
            if not len(members):
                continue
            # A zero vector scores 0 with everything, so it may point anywhere.
            radius = np.where(q_length[members] > 0, _angles(q_way[members], centre), 0).max()
            bound = v_length * np.cos(np.clip(_angles(v_way, centre) - radius, 0, None))
            order = np.argsort(-bound)
            best = np.full((len(members), k), -np.inf)
            floor = low[members]
            for begin in range(0, len(order), STEP):
                # Angles are rounded, so the bound gets a margin.
                highest = q_length[members] * bound[order[begin]] + 1e-6 * q_length[members] * v_length.max()
                walking = highest >= floor
                members, best, floor = members[walking], best[walking], floor[walking]
                if not len(members):
                    break
                step = order[begin : begin + STEP]
                scores = q[members] @ v[step].T
                fits = (q_label[members, None] == v_label[step]) == same_label
                fits &= (asking[members, None] != ids[step]) & (scores >= floor[:, None]) & (scores <= high[members, None])
                best = -np.partition(-np.hstack([best, np.where(fits, scores, -np.inf)]), k - 1, axis=1)[:, :k]
                floor = np.maximum(floor, best.min(axis=1))
                a, b = np.nonzero(fits & (scores >= floor[:, None]))
                found.append(np.column_stack([members[a], step[b], scores[a, b].astype(np.int64)]))
        if not found:
            return schema.empty_table()
        a, b, score = np.concatenate(found).T
        order = np.lexsort([ids[b], -score, a])
        a, b, score = a[order], b[order], score[order]
        nth = np.arange(len(a)) - np.searchsorted(a, a)
        a, b, score = (x[nth < k] for x in (a, b, score))
        return pa.table([numbers[a], asking[a], ids[b], score], schema=schema)

    return walk


def _search(requests: DataFrame, candidates: DataFrame, blocks: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """The first ``k`` candidates of each request, from all pairs of blocks, ranked from 1."""
    asked, there = blocks

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def dealt(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)

    left = requests.select("*", F.size("v").alias("size"), dealt(asked, "a"), every(there, "b"))
    right = candidates.select("*", F.size("v").alias("size"), every(asked, "a"), dealt(there, "b"))
    keys = ("size", "a", "b")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _walk(k, same_label), "request long, anchor_id long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels below the positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Anchors are the rows whose ``vec_id``
    is divisible by ``every``; scores are inner products of the components times ``scale``,
    rounded down. An anchor's positives are the first other rows of its label, higher scores
    first, then smaller ids. A negative scores at most as high as its positive and at least
    ``least_percent`` of it. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or a non-finite one, take no part, nor do
    vectors too long for exact scores. Rows that share an id count as one; vectors are compared
    only with those of as many components. An empty table gives an empty one.
    """
    rows = saved(usable_rows(vectors, scale), "vectors")
    asked = F.col("id") % every == 0
    # Of equal rows, only the first few can be among anyone's first; one more, as an anchor skips itself.
    copy = F.row_number().over(Window.partitionBy("label", "v").orderBy("id"))
    candidates = saved(rows.withColumn("copy", copy).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy"), "candidates")
    anchors, others = rows.agg(F.count_if(asked), F.count("*")).first()
    blocks = (-(-anchors // ANCHORS_AT_ONCE) or 1, -(-others // CANDIDATES_AT_ONCE) or 1)

    first = rows.where(asked).select(
        "id", "label", "v", F.lit(0).cast("long").alias("request"), F.lit(-EXACT).alias("low"), F.lit(EXACT).alias("high")
    )
    near = _search(first, candidates, blocks, positives, same_label=True)
    near = saved(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # No score is below a negative one and yet above most of it.
    ranges = near.where("positive_score >= 0").select(
        F.col("anchor_id").alias("id"), F.col("positive_id").alias("request"),
        F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"),
    )
    below = _search(rows.where(asked).join(ranges, "id"), candidates, blocks, negatives, same_label=False)
    below = below.select(
        "anchor_id", F.col("request").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return below.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
