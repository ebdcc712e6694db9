"""Fill-in-the-middle, packing and hard negatives against plain Python on small rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import byte_vocabulary, fill_in_middle, hard_negatives, packing

# Made up for these tests: nulls, marks inside texts, texts longer than a piece, equal rows.
TEXTS = [None, "", "a", "ab <P> cd", "x" * 9_000, "日本語のテキスト " * 700, "plain words here", "a <", "😀é" * 2_100]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "z") for i, t in enumerate(TEXTS * 6)] + [(3, "again", "z"), (None, "no id", "z"), (6, "plain words here", "z")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, TEXT string").repartition(3)


def expected_output(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(text) + 1) for d in draws[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return "plain", text, None, None
    if draws[3] % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


def test_outputs_and_restored_texts(docs):
    texts = [(r[0], r[1] or "") for r in docs.collect()]
    expected = Counter()
    for doc_id, text in texts:
        form, output, prefix, middle = expected_output(doc_id, text)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
        expected[doc_id, len(text), form, prefix, middle, *digests] += 1
    assert len({key[2] for key in expected}) == 3
    output = fill_in_middle.with_digest(fill_in_middle.fill_in_middle(docs), "output")
    rows = fill_in_middle.with_digest(fill_in_middle.restored(output), "text").where("piece IS NULL")
    got = rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "text").collect()
    assert Counter(map(tuple, got)) == expected


def test_pieces_in_order_make_the_output_text(docs):
    pieces = fill_in_middle.fill_in_middle(docs).where("piece IS NOT NULL").select(*fill_in_middle.DOCUMENT, "piece")
    outputs = defaultdict(str)
    for *document, piece in pieces.collect():
        outputs[tuple(document)] += piece
        assert len(piece) <= fill_in_middle.PIECE_CHARS + 3
    expected = Counter((r[0], expected_output(r[0], r[1] or "")[1]) for r in docs.collect())
    assert Counter((key[0], text) for key, text in outputs.items()) == expected
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return byte_vocabulary.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_vocabulary_gives_the_library_ids(vocabulary):
    odd = ["it's  we'll\n\n x", "<|endoftext|> end", " " * 6_000 + "a", "word " * 3_000 + "9" * 6_000, "\x1c\x85 　z", *map(str, TEXTS)]
    for text in odd:
        assert vocabulary.encode(text).tolist() == vocabulary.library.encode(text, add_special_tokens=False).ids
    for text in odd:
        parts = list(byte_vocabulary.slices(text, 50))
        assert "".join(parts) == text
        if "<|" not in text:
            ids = [i for part in parts for i in vocabulary.library.encode(part, add_special_tokens=False).ids]
            assert ids == vocabulary.library.encode(text, add_special_tokens=False).ids


def test_the_fast_encoder_knows_the_special_tokens(vocabulary):
    # Without any, it stops at every character to look for them.
    assert vocabulary.fast.special_tokens_set == set(vocabulary.special) == {"<|endoftext|>"}


@pytest.mark.parametrize("size, open_sequences", [(64, 3), (2048, 64)])
def test_packing_places_every_id_once(docs, vocabulary, size, open_sequences):
    packed = packing.pack_documents(docs, vocabulary, 1, size, open_sequences).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert len(ids) == r["length"] > 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
    assert sorted(sequences) == list(range(len(sequences)))
    short = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size and at & (at - 1) == 0
        short += [at] if at < size else []
    assert len(set(short)) == len(short)
    expected = defaultdict(list)
    for r in docs.collect():
        ids = vocabulary.encode(r[1] or "").tolist() + [1]
        expected[r[0], len(ids)] += list(enumerate(ids))
    got = {key: sorted((start + i, x) for start, ids in pieces for i, x in enumerate(ids)) for key, pieces in documents.items()}
    assert got == {key: sorted(ids) for key, ids in expected.items()}


def test_packing_an_empty_table(docs, vocabulary):
    assert packing.pack_documents(docs.limit(0), vocabulary, 1).count() == 0


def first_negatives(rows, every, k=5):
    """All anchors against all rows, one by one."""
    for anchor, label, v in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in rows if i != anchor and len(w) == len(v))
        for s, positive, _ in [x for x in scored if x[2] == label][:k]:
            fits = [(i, -n) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s]
            for rank, (i, n) in enumerate(fits[:k], 1):
                yield anchor, positive, rank, i, -s, n


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 5] + rng.normal(size=6) * 0.4).tolist()) for i in range(500)]
    # Equal vectors, zeros, another length; then rows that take no part.
    rows += [(1_000 + i, i % 2, [0.5] * 6) for i in range(200)] + [(2_000 + i, i % 2, [0.0] * 6) for i in range(10)]
    rows += [(3_000 + i, i % 2, [1.0, float(i)]) for i in range(9)]
    odd = [(4_000, None, [1.0] * 6), (4_005, 1, None), (4_010, 1, [None] * 6), (4_015, 1, [float("nan")] * 6), (None, 1, [9.0] * 6)]
    frame = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, label int, embedding array<double>")
    frame = frame.withColumn("Label2", F.lit("x"))
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    expected = set(first_negatives(whole, every=5))
    got = [tuple(r) for r in hard_negatives.hard_negatives(frame, every=5).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected
    assert hard_negatives.hard_negatives(frame.limit(0)).count() == 0
