"""Operators that compare rows with each other, against brute force on small corpora."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import near_duplicates, neighbours, repeats
from tallyloom.llm.components import connected_components


@pytest.mark.parametrize("in_one_task", [0, 1000])
def test_components_of_chains_and_stars(spark, in_one_task):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "x int, y int"), in_one_task).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "x int, y int"), in_one_task).count() == 0


def _linked(docs: list[tuple[int, str | None]], words: int) -> dict[int, int]:
    """Component of each document by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        parts = (text or "").encode().lower().split()
        n = min(words, len(parts)) or 1
        sets[doc_id] = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if parts else set()
    root = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    docs: list[tuple[int, str | None]] = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.choice([1, 2, 8])):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(words)))
    docs += [(900, None), (901, ""), (902, " \n"), (903, "One  Two"), (904, "one\ttwo"), (905, "two one")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for words in (4, 5):
        found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(df, words).collect()}
        assert found == _linked(docs, words)
    extra = spark.createDataFrame([(1, docs[1][1]), (None, "one two"), (None, "only here")], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(df.unionAll(extra)).collect()
    wanted = set(_linked(docs, 5).values())
    assert Counter(r["doc_id"] for r in kept) == Counter([*wanted, None])
    assert near_duplicates.drop_near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5_000])
def test_edited_copies_are_linked_through_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # 5,000: the copies fill several blocks
    rng = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    docs: list[tuple[int, str | None]] = [(150, " ".join(original))]
    for copy in range(150):
        words = list(original)
        for place in rng.sample(range(5, 195, 6), 4):
            words[place] = f"edit{copy}"
        docs.append((copy, " ".join(words)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(df).collect()}
    assert found == _linked(docs, 5) == dict.fromkeys(range(151), 0)


def _without_repeats(docs: list[tuple[int, str | None]]) -> list[tuple[int, bytes, int]]:
    """Id, remaining bytes and number of removed runs of each text, by counting every string."""
    size = repeats.LENGTH
    raw = {d: (t or "").encode() for d, t in docs}
    seen = Counter(data[i : i + size] for data in raw.values() for i in range(len(data) - size + 1))
    out = []
    for doc_id, data in sorted(raw.items()):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if seen[data[i : i + size]] > 1:
                gone[i : i + size] = True
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)))
    return out


@pytest.mark.parametrize("at_once", [10_000, 5])
def test_repeats_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "HULLS_AT_ONCE", at_once)  # 5: most cores are compared in rows
    rng = random.Random(2)
    base = "".join(rng.choice("abcde fgé") for _ in range(2500))
    docs: list[tuple[int, str | None]] = []
    for i in range(50):
        start = rng.randrange(1800)
        letters = list(base[start : start + rng.randint(300, 1500)])
        for _ in range(rng.randint(0, 3)):
            letters[rng.randrange(len(letters))] = "#"
        docs.append((i, "".join(rng.choice("xyz ") for _ in range(i)) + "".join(letters)))
    docs += [(200, "a" * 900), (201, "ab" * 300), (202, None), (203, ""), (204, "a" * 399)]
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), r["n_spans"]) for r in rows) == _without_repeats(docs)


def test_a_passage_across_parts_of_a_very_long_text_is_removed(spark):
    rng = random.Random(4)
    text, other, passage = ("".join(rng.choices("abcdefgh", k=n)) for n in (repeats.STRETCH - 500, 3000, 1200))
    docs = [(1, text + "<" + passage + ">" + other), (2, "[" + passage + "]")]
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in rows} == {1: text + "<>" + other, 2: "[]"}


def test_one_passage_in_most_rows_is_removed_from_all(spark):
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh", k=900))
    docs = [(i, f"{i} " * (i % 3) + passage + f" {i}" * (i % 2)) for i in range(300)]
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), r["n_spans"]) for r in rows) == _without_repeats(docs)


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = neighbours.hilbert_place(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours_reach_the_recall(spark, sample_dir):
    table = spark.read.parquet(os.path.join(sample_dir, "embeddings.parquet"))
    rows = [r for r in table.collect() if r["embedding"]]
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, every=20, window_rows=64).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits.append(len(set(best.tolist()) & set(found[ids[i]])) / 20)
    assert np.mean(hits) >= 0.9


def test_nearest_with_odd_vectors_and_ties(spark):
    same = [(i, [1.0, 0.0]) for i in range(20, 60)]
    odd = [(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [1.0]), (None, [1.0, 1.0]), (5, [None, 1.0])]
    df = spark.createDataFrame(same + odd + [(6, [3.0, 0.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(df, every=20, k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in rows] == [
        (20, 6, 3.0), (20, 21, 1.0), (20, 22, 1.0), (40, 6, 3.0), (40, 20, 1.0), (40, 21, 1.0)
    ]
    assert neighbours.nearest(df.limit(0), every=20).count() == 0


def test_vectors_of_each_length_are_searched(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)] + [(i, [1.0, 2.0, -float(i)]) for i in range(30, 36)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10, k=2)
    nearest: dict[int, list[int]] = {}
    for r in found.orderBy("query_id", "rank").collect():
        nearest.setdefault(r["query_id"], []).append(r["vec_id"])
    assert nearest == {0: [1, 2], 10: [29, 28], 20: [29, 28], 30: [35, 34]}


def test_queries_far_from_all_candidates_get_neighbours(spark):
    same = [(i, [1.0, 0.0, 0.0]) for i in range(600)]
    # Short vectors are candidates at one place of the curve and queries at another.
    short = [(i, [0.0, 0.001, i * 1e-8]) for i in range(600, 1000)]
    df = spark.createDataFrame(same + short, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(df, every=2, k=3, window_rows=16).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {i: len(ids) for i, ids in found.items()} == dict.fromkeys(range(0, 1000, 2), 3)
    assert all(found[i] == [j for j in range(4) if j != i][:3] for i in range(0, 600, 2))
