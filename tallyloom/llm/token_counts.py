"""Token counts of whole texts, huge ones included.

Encoding a huge text at once takes memory for every token's record, so it is read in chunks
that overlap. Two neighbouring chunks are joined at a boundary that both have and that no
context can move: tokens of a byte-level vocabulary never reach from other text into white
space, so a token always ends where white space follows other text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.library import LibraryTokenizer, read_tokenizer
from tallyloom.llm.pieces import WHITE_SPACE
from tallyloom.llm.texts import in_chunks, pick

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


def count_in_chunks(
    text: str, tokenizer: LibraryTokenizer, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """The number of tokens of ``text``, from chunks of about ``chunk`` characters.

    Where two chunks share no safe boundary, the second begins earlier, twice as far each
    time; where the first has none at all, it is encoded anew at twice the length.
    """

    def ends(start: int, stop: int) -> np.ndarray:
        encoded = tokenizer.tokenizer.encode(text[start:stop], add_special_tokens=False)
        return start + np.fromiter((end for _, end in encoded.offsets), np.int64, len(encoded))

    def safe(at: np.ndarray, stop: int) -> set[int]:
        return {p for p in at.tolist() if p < stop and text[p - 1] not in WHITE_SPACE and text[p] in WHITE_SPACE}

    total, begin, stop = 0, 0, min(len(text), chunk)
    left, skip, reach = ends(begin, stop), 0, overlap  # the first `skip` tokens of left are counted
    while stop < len(text):
        start = stop - reach
        if start <= begin:
            stop = min(len(text), begin + 2 * (stop - begin))
            left, skip, reach = ends(begin, stop), 0, overlap
            continue
        next_stop = min(len(text), start + max(chunk, 2 * reach))
        right = ends(start, next_stop)
        common = safe(left[left > start], stop) & safe(right[right <= stop], stop)
        if not common:
            reach *= 2
            continue
        begin = max(common)
        total += int(np.flatnonzero(left == begin)[-1]) + 1 - skip
        skip = int(np.flatnonzero(right == begin)[-1]) + 1
        left, stop, reach = right, next_stop, overlap
    return total + len(left) - skip


def token_count(spark: SparkSession, text: Column, tokenizer: LibraryTokenizer) -> Column:
    """How many tokens the library makes of each text; none of a null or empty one."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts: list[int] = []
            for texts in in_chunks(batch):
                short = [text if len(text) <= CHUNK_CHARS else "" for text in texts]
                counts += [
                    count_in_chunks(text, shared.value) if len(text) > CHUNK_CHARS else len(ids) // 4
                    for text, ids in zip(texts, shared.value.encode(short))
                ]
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: LibraryTokenizer, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    Null and repeated ids stay, a null text counts as empty, and an empty table gives none.
    """
    rows = pick(docs, doc_id="doc_id", text="text")
    return rows.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of 512 tokens."""
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
