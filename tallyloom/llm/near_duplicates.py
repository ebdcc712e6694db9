"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are compared by their sets of word shingles. Each tree of the forest sorts the
distinct sets by its own sequence of MinHash values. Similar sets share a long prefix and so
stand near each other; where many sets share a prefix, the order goes by deeper values, so
neighbours there are alike to a greater depth. Neighbours are candidates, and a candidate
pair is a link only if its full sets are similar enough.

Where more sets share a prefix than neighbours are looked at, a set may be similar only to one
that stands far away, as edited copies are to their original but not to each other. There all
sets that the neighbours have not brought together are compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.tables import saved
from tallyloom.llm.texts import in_chunks, list_array, numbered, pick, position

TREES = 16
DEPTH = 6
# Two sets of similarity 0.8 share the first 3 values of a tree in half of all trees; that
# they do so in none of 16 trees happens to one pair in 100,000.
LEAST_DEPTH = 3
REACH = 3  # neighbours looked at on either side
# Sets compared at once hold about so many shingles on each side; a set counts as SET_COST more.
BLOCK = 1 << 17
SET_COST = 128
_VALUE_BYTES = 4


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer.

    Words are what ASCII white space separates; capital ASCII letters count as small ones.
    """
    parts = text.encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    total = np.zeros(len(parts) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The MinHash values of sets that aren't empty, a row each."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(factors), len(sets)), ">u4")
    if sets:
        hashes = np.concatenate(sets)
        begins = np.cumsum([0, *map(len, sets[:-1])])
        for row, factor in zip(out, factors):
            row[:] = np.minimum.reduceat((hashes ^ (factor >> np.uint64(7))) * factor >> np.uint64(32), begins)
    return np.ascontiguousarray(out.T)


def _described(text: Column, words: int) -> Column:
    """``struct<n, key, signature>``: the set's size, a hash of it, and its MinHash values."""

    @F.arrow_udf("struct<n: long, key: binary, signature: binary>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for texts in in_chunks(batch):
                sets = [shingle_set(text, words) for text in texts]
                rows = iter(_signatures([s for s in sets if len(s)]))
                sizes += map(len, sets)
                keys += [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                signatures += [next(rows).tobytes() if len(s) else None for s in sets]
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["n", "key", "signature"])

    return describe(text)


def _shingles(text: Column, words: int) -> Column:
    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingle_set(text, words) for texts in in_chunks(batch) for text in texts]
            yield list_array([len(s) for s in sets], pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))

    return shingles(text)


def _neighbours(rows: Sequence[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """Pairs of sets at most REACH apart in a tree's order that share its first values."""
    prefix = 1 + LEAST_DEPTH * _VALUE_BYTES
    for apart in range(1, REACH + 1):
        for (place, a), (other, b) in zip(rows, rows[apart:]):
            if place[:prefix] == other[:prefix] and a != b:
                yield max(a, b), min(a, b)


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``a > b`` of set keys that are neighbours in some tree's order.

    Sets with the same values in a tree, such as many copies of one text, are in an order of
    that tree's own (by another part of their keys), so each meets other ones in every tree.
    """
    width = DEPTH * _VALUE_BYTES
    place = [
        F.concat(
            F.lit(bytes([tree])), F.substring("signature", 1 + tree * width, width), F.substring("key", 1 + tree, 4)
        )
        for tree in range(TREES)
    ]
    forest = sets.select(F.explode(F.array(*place)).alias("place"), "key")
    ordered = forest.repartitionByRange("place", "key").sortWithinPartitions("place", "key")

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def out(pairs, border=None) -> pa.RecordBatch:
            a, b = ([p[i] for p in pairs] for i in (0, 1))
            columns = [pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array([border] * len(a), pa.int32())]
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "border"])

        first, last = [], []
        for batch in batches:
            rows = list(zip(batch["place"].to_pylist(), batch["key"].to_pylist()))
            first = first if len(first) >= REACH else (first + rows)[:REACH]
            yield out(list(set(_neighbours(last + rows))))
            last = (last + rows)[-REACH:]
        # Neighbours across two partitions are paired up from these few rows.
        yield out(first + last, part)

    found = saved(ordered.mapInArrow(pair_up, "a binary, b binary, border int"), "neighbours")
    borders = found.where("border IS NOT NULL").collect()  # 2 * REACH rows for each partition at most
    rows = sorted({(r["border"], bytes(r["a"]), bytes(r["b"])) for r in borders})
    across = sorted(set(_neighbours([row[1:] for row in rows])))
    extra = sets.sparkSession.createDataFrame([tuple(map(bytearray, p)) for p in across], "a binary, b binary")
    return saved(found.where("border IS NULL").select("a", "b").unionAll(extra).distinct(), "candidates")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose sets share ``similarity`` percent of their union."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    shared = both.withColumn("both", F.size(F.array_intersect("x", "y")))
    union = F.size("x") + F.size("y") - F.col("both")
    return shared.where(100 * F.col("both") >= similarity * union).select("a", "b")


def _links(candidates: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Roots of all sets that candidate pairs link, directly or through others.

    A pair within one component needs no test. So each set's pairs are tested a few at a time,
    four times as many in each round, and pairs that have become needless are left out.
    """
    roots, links, open_pairs, share = None, None, candidates, 1
    while True:
        rank = F.row_number().over(Window.partitionBy("a").orderBy("b"))
        ranked = saved(open_pairs.select("a", "b", rank.alias("rank")), "open-pairs")
        if ranked.isEmpty():
            return roots
        found = _confirmed(ranked.where(F.col("rank") <= share).select("a", "b"), sets, similarity)
        links = saved(found if links is None else links.unionAll(found), "links")
        roots = connected_components(links)
        open_pairs = ranked.where(F.col("rank") > share).select("a", "b")
        for end in ("a", "b"):
            own = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
            open_pairs = open_pairs.join(own, end, "left")
        same = F.coalesce(F.col("root_a") == F.col("root_b"), F.lit(False))
        open_pairs = open_pairs.where(~same).select("a", "b")
        share *= 4


def _shared(row: np.ndarray, shingles: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets ``x`` has in common with each of ``y``.

    ``row`` names the set of each of the ``shingles``.
    """
    column = np.unique(shingles, return_inverse=True)[1]
    useful = np.bincount(column) > 1
    for side in (x, y):
        useful &= np.bincount(column[np.isin(row, side)], minlength=len(useful)) > 0
    keep = useful[column]
    row, column = row[keep], (np.cumsum(useful) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(x), len(y)))
    width = 4096
    for begin in range(0, int(useful.sum()), width):
        part = slice(*np.searchsorted(column, (begin, begin + width)))
        has = np.zeros((max(x.max(), y.max()) + 1, width), np.float32)
        has[row[part], column[part] - begin] = 1
        shared += has[x] @ has[y].T
    return shared


def _compare_blocks(similarity: int):
    """Links between the components of two blocks of sets that share a tree's first values."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def compare(table: pa.Table) -> pa.Table:
        tree, low, high = (table[name][0].as_py() for name in ("tree", "low", "high"))
        block = table["block"].to_numpy()
        x, y = np.flatnonzero(block == low), np.flatnonzero(block == high)
        roots = table["root"].combine_chunks().dictionary_encode()
        own = roots.indices.to_numpy().astype(np.int64)
        size = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
        total = size[x, None] + size[y]
        alike = (own[x, None] != own[y]) & (100 * np.minimum(size[x, None], size[y]) >= similarity * np.maximum(size[x, None], size[y]))
        # Sets that meet in an earlier tree too are compared there.
        codes = pc.list_flatten(table["codes"]).to_numpy().reshape(-1, TREES)
        for earlier in range(tree):
            alike &= codes[x, earlier, None] != codes[y, earlier]
        if not alike.any():
            return schema.empty_table()
        shared = _shared(np.repeat(np.arange(len(size)), size), pc.list_flatten(table["shingles"]).to_numpy(), x, y)
        alike &= 100 * shared >= similarity * (total - shared)
        # Each set takes the lowest component that it is linked with, directly or through others.
        lowest, before = own.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            lowest[x] = np.minimum(lowest[x], np.where(alike, lowest[y], len(own)).min(axis=1))
            lowest[y] = np.minimum(lowest[y], np.where(alike, lowest[x, None], len(own)).min(axis=0))
        links = np.unique(np.column_stack([own, lowest])[own != lowest], axis=0)
        return pa.table([roots.dictionary.take(pa.array(links[:, i])) for i in (0, 1)], schema=schema)

    return compare


def _crowded_links(sets: DataFrame, full: DataFrame, roots: DataFrame, similarity: int) -> DataFrame:
    """Links that neighbours in a tree's order miss, as pairs of roots.

    Where more sets share a tree's first values than neighbours are looked at, they are dealt
    out to blocks, and each pair of blocks is compared in a group of its own. The largest
    component there has its own blocks, which need no comparison with each other.
    """
    width = DEPTH * _VALUE_BYTES
    prefixes = [F.substring("signature", 1 + tree * width, LEAST_DEPTH * _VALUE_BYTES) for tree in range(TREES)]
    members = full.select("key", (F.size("shingles") + SET_COST).alias("cost"))
    members = members.join(sets.select("key", F.array(*map(F.xxhash64, prefixes)).alias("codes")), "key")
    members = members.join(roots.withColumnRenamed("node", "key"), "key", "left")
    members = saved(members.withColumn("root", F.coalesce("root", "key")), "members")

    places = members.select("key", "root", "codes", "cost", F.posexplode("codes").alias("tree", "code"))
    region = ["tree", "code"]
    crowds = places.groupBy(*region, "root").agg(F.count("*").alias("n"), F.sum("cost").alias("cost"))
    crowds = crowds.groupBy(*region).agg(
        F.sum("n").alias("n"), F.sum("cost").alias("all"), F.max(F.struct("cost", "root")).alias("main")
    )
    apart = crowds.where((F.col("n") > REACH + 1) & (F.col("all") > F.col("main.cost"))).select(
        *region,
        F.col("main.root").alias("main"),
        F.ceil(F.col("main.cost") / BLOCK).alias("inner"),
        F.ceil((F.col("all") - F.col("main.cost")) / BLOCK).alias("outer"),
    )
    is_main, spread = F.col("root") == F.col("main"), F.xxhash64("key")
    block = F.when(is_main, F.pmod(spread, "inner")).otherwise(F.col("inner") + F.pmod(spread, "outer"))
    first = F.when(is_main, F.col("inner")).otherwise(0)
    others = F.explode(F.sequence(first, F.col("inner") + F.col("outer") - 1)).alias("other")
    dealt = places.join(saved(apart, "crowds"), region).withColumn("block", block)
    dealt = dealt.select(*region, "key", "root", "codes", "block", others)
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    compared = dealt.join(full, "key").groupBy(*region, "low", "high")
    return saved(compared.applyInArrow(_compare_blocks(similarity), "a binary, b binary"), "crowded-links")


def group_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """For every row of ``docs``: the group of near duplicates that it belongs to.

    Two documents are linked if their sets of runs of ``words`` words share at least
    ``similarity`` percent of their union; links carry on from document to document. Returns
    ``doc_id``, ``text_hash``, ``n_shingles``, ``group`` (any value, one per group) and
    ``component_id``, the smallest ``doc_id`` of the group.

    Texts that are null or blank are linked with nothing. Rows that repeat a ``doc_id`` are
    documents of their own, a null ``doc_id`` is never the smallest unless all of its group
    are null, and an empty table gives an empty one.
    """
    rows = pick(docs, doc_id="doc_id", text="text")
    text_hash = F.xxhash64("text").alias("text_hash")
    described = rows.select("doc_id", text_hash, _described(F.col("text"), words).alias("d"))
    described = saved(described.select("doc_id", "text_hash", "d.*"), "signatures")

    # One document stands for all that have its very set.
    member = F.struct("doc_id", "text_hash")
    sets = described.where("key IS NOT NULL").groupBy("key").agg(
        F.min(member).alias("member"), F.min("signature").alias("signature")
    )
    sets = saved(sets, "sets")
    candidates = _candidates(sets)
    concerned = candidates.select(F.col("a").alias("key")).unionAll(candidates.select("b")).distinct()
    wanted = sets.join(concerned, "key", "left_semi").select("key", "member.doc_id", "member.text_hash")
    same_row = (rows["doc_id"].eqNullSafe(wanted["doc_id"])) & (F.xxhash64(rows["text"]) == wanted["text_hash"])
    texts = rows.join(wanted, same_row).select("key", "text")
    full = saved(texts.select("key", _shingles(F.col("text"), words).alias("shingles")), "shingles")
    full = full.dropDuplicates(["key"])
    roots = _links(candidates, full, similarity)

    if roots is not None:
        more = _crowded_links(sets, full, roots, similarity)
        if not more.isEmpty():
            roots = connected_components(roots.toDF("a", "b").unionAll(more))
        described = described.join(roots.withColumnRenamed("node", "key"), "key", "left")
    else:
        described = described.withColumn("root", F.lit(None).cast("binary"))
    alone = F.unhex(F.sha2(F.concat_ws(":", F.lit("blank"), "doc_id", "text_hash"), 256))
    grouped = described.withColumn("group", F.coalesce("root", "key", alone))
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), "group", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one of the smallest ``doc_id``.

    All columns stay. Among rows with the same ``doc_id`` and text, any one is kept.
    """
    groups = group_near_duplicates(docs, words, similarity)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    names = docs.columns
    plain = numbered(docs)
    doc_id, text = (plain[f"c{position(names, name)}"] for name in ("doc_id", "text"))
    hashed = plain.select("*", doc_id.alias("own_id"), F.xxhash64(text).alias("text_hash"))
    same = hashed["own_id"].eqNullSafe(kept["kept_id"]) & (hashed["text_hash"] == kept["kept_hash"])
    one_each = hashed.join(kept, same, "left_semi").dropDuplicates(["own_id", "text_hash"])
    return one_each.drop("own_id", "text_hash").toDF(*names)


def run_group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    groups = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
    return groups.select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
