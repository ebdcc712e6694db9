"""Operators on single texts: exact round trips, the libraries' own results, held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyloom.llm import bpe, decontaminate, huffman, language, quality, secrets, token_counts, token_files
from tallyloom.llm.byte_vocabulary import read_vocabulary
from tallyloom.llm.library import read_tokenizer
from tallyloom.session import run_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [
    None, "", " ", "\n\n  a", "it's we'll 've 's't", "x  y  z", "漢字かな ١٢٣", "a" * 3000, "<|endoftext|> end",
    "tab\tand\0zero", "é" * 500 + " 'd", "don't!!  ''s",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a null and a repeated id, and a column whose name differs in case only."""
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, TEXT string")


def test_byte_pair_encoding_equals_the_library_and_decodes(spark, folder, odd_docs):
    ranks = bpe.read_ranks(os.path.join(folder, bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode_documents(odd_docs, ranks).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] != 3}
    for i, text in enumerate(ODD_TEXTS):
        if i != 3:
            assert by_id[i]["ids"] == library.encode_ordinary(text or "")
            assert bytes(by_id[i]["decoded"]) == (text or "").encode()
    assert all(r["intact"] for r in rows)
    assert bpe.encode_documents(odd_docs.limit(0), ranks).count() == 0


def test_byte_pair_encoding_of_a_text_of_several_megabytes(spark, folder):
    ranks = bpe.read_ranks(os.path.join(folder, bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = " ".join(f"Line {i}, it's  ünlike\n others." for i in range(100_000))
    row = bpe.encode_documents(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string"), ranks).where("doc_id = 1").first()
    assert row["ids"] == library.encode_ordinary(text)
    assert bytes(row["decoded"]) == text.encode()


def test_huffman_codes_are_optimal_within_their_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 0, 21])
    free, tight = huffman.code_lengths(counts, 20), huffman.code_lengths(counts, 4)
    assert free.tolist() == [7, 7, 6, 5, 4, 3, 2, 0, 1]
    assert tight.max() == 4 and sum(2.0 ** -n for n in tight if n) == 1
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 3000):
        ids = rng.choice(9, n, p=counts / counts.sum())
        code = huffman.HuffmanCode(tight)
        data, begins = code.encode(ids)
        assert (code.decode(data, begins, n) == ids).all()


def test_token_files_give_back_the_library_ids_in_order(spark, folder, odd_docs):
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    docs = odd_docs.toDF("doc_id", "text", "more").where("doc_id IS NOT NULL AND coalesce(text, '') <> 'again'")
    for table in (docs, docs.limit(0)):
        path = run_dir(spark, "test-token-files")
        token_files.write_token_files(table, path, vocabulary, end_id=0)
        rows = sorted(token_files.read_token_files(spark, path).collect())
        texts = sorted((r["doc_id"], r["text"]) for r in table.collect())
        start = 0
        assert len(rows) == len(texts)
        for row, (doc_id, text) in zip(rows, texts):
            ids = vocabulary.library.encode(text or "", add_special_tokens=False).ids + [0]
            assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
            assert zlib.crc32(bytes(row["ids"])) == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)


def test_token_files_are_in_the_order_of_their_documents(spark, folder):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.repeat(F.lit("x y "), (F.col("id") % 90).cast("int"))).alias("text"))
    path = run_dir(spark, "test-token-files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_files.write_token_files(docs.repartition(5), path, read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), end_id=0)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = spark.read.parquet(f"{path}/blocks").select("*", F.input_file_name().alias("file"))
    starts = [r["start"] for r in sorted(blocks.collect(), key=lambda r: (r["file"], r["start"]))]
    assert len(starts) > 1 and starts == sorted(starts)


def test_token_counts_survive_chunks_without_safe_boundaries(spark, folder, odd_docs):
    tokenizer = read_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "é", "<|endoftext|>", "the ", "ing", "'s", "1", "漢"]
    for i in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 300)))
        text = re.sub(r"\s", "", text) if i % 5 == 0 else text
        whole = len(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_in_chunks(text, tokenizer, chunk=40, overlap=4) == whole
    rows = token_counts.count_tokens(odd_docs, tokenizer).collect()
    assert sum(r["n_tokens"] == 0 for r in rows) == 2 and len(rows) == len(ODD_TEXTS) + 2
    assert next(r for r in rows if r["doc_id"] == 7)["n_bytes"] == 3000


def test_secrets_are_those_of_the_patterns(spark, odd_docs):
    # Made-up credentials for the test.
    patterns = {
        "assign": (secrets.ASSIGN, lambda m: len(m[2]) >= 12),
        "access": (secrets.ACCESS, lambda m: len(m[0]) >= 18),
        "hex": (secrets.HEX, lambda m: len(m[0]) >= 16),
    }
    rng = random.Random(1)
    parts = ["token", "=", ": ", "secret", "AKIA", "AKIAABCDEFGH1234567", "deadbeef", "0123456789", "ſecret", "漢",
             " ", "passwd", '"', "api_key", "apiKEY", "abcdefghijklmnop"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        data = text.encode("latin-1", "replace")
        wanted = {(k, *m.span()) for k, (p, ok) in patterns.items() for m in p.finditer(data) if ok(m)}
        assert {s for s in secrets.find_secrets(text) if s[0] != "checked"} == wanted
    body = b"A" * 30
    digits, value = b"", zlib.crc32(body)
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secrets._DIGITS[digit : digit + 1] + digits
    good = "ghp_" + (body + digits).decode()
    assert secrets.find_secrets(f"é {good}.") == [("checked", 2, 42)]
    assert secrets.find_secrets(good[:-1] + ("0" if good[-1] != "0" else "1")) == []
    df = spark.createDataFrame([(f"a {good} b",), (None,), ("clean",)], "text string")
    assert [r[0] for r in df.select(secrets.redact(F.col("text"))).collect()] == ["a [secret] b", None, "clean"]
    assert secrets.scan_secrets(odd_docs).where(F.size("spans") > 0).count() == 1  # the long run of one hex digit


def test_leaks_within_the_edit_budget_are_found(spark, odd_docs):
    rng = random.Random(5)
    passages = [(i, "".join(rng.choice("abcdefgh ") for _ in range(rng.randint(40, 300)))) for i in range(20)]
    index = decontaminate.PassageIndex(passages)
    texts, planted = [], []
    for i in range(200):
        n = rng.randrange(20)
        edits = rng.randint(0, int(index.budget[n]))
        letters = list(passages[n][1])
        for _ in range(edits):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "z"])
        around = "".join(rng.choice("ijklm é") for _ in range(i % 70))
        texts.append(around + "".join(letters) + around)
        planted.append((n, edits, len(around)))
    for found, (n, edits, start) in zip(index.find(texts), planted):
        match = next(m for m in found if m[0] == n)
        assert match[3] <= edits and abs(match[1] - start) <= edits + 1
    assert index.find(["ijkl mnop " * 50, ""]) == [[], []]
    benchmark = spark.createDataFrame([(1, "漢字かな ١٢٣"), (1, "漢字かな ١٢٣"), (2, None), (3, "short")], "item_id int, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(odd_docs, benchmark).collect()] == [(6, 1)]
    assert decontaminate.find_leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_quality_model_tells_held_out_rows_apart(spark, sample_dir, odd_docs):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = quality.run_score_quality(spark, sample_dir).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    nothing = quality.train(odd_docs, labels.limit(0))
    assert {r[0] for r in odd_docs.toDF("a", "b", "c").select(quality.quality_score(spark, F.col("b"), nothing)).collect()} == {0.5}


def test_language_network_is_right_on_held_out_rows(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    found = language.run_identify_language(spark, sample_dir).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95
    # Two made-up languages, and texts that have no letter.
    rows = [("aba bab " * 20, "x"), ("oro ror " * 20, "y")] * 5
    network = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([("bab aba bab",), ("ror oro oro",), ("12 !?",), ("",), (None,)], "text string")
    got = [r[0]["lang"] for r in texts.select(language.predict_language(spark, F.col("text"), network)).collect()]
    assert got == ["x", "y", "und", "und", "und"]
    # One long text in which the language shows only here and there, and a repeated row.
    rows = [(("0 " * 500 + "aba bab ") * 40, "x"), ("oro ror " * 900, "y"), ("oro ror " * 900, "y")]
    network = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert [r[0]["lang"] for r in texts.select(language.predict_language(spark, F.col("text"), network)).collect()] == got
    assert language.train(spark.createDataFrame([], "text string, lang string")) is None
