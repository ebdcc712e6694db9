"""Files of token ids, Huffman-coded by the counts of the whole corpus.

A folder of token files holds two Parquet tables:

* ``code``: the code length of every id that occurs (``id``, ``bits``).
* ``blocks``: runs of whole documents. ``start`` is the number of ids before the block, which
  is also its place in the order of ``doc_id``; ``doc_ids`` and ``sizes`` list its documents
  and their ids; ``data`` holds the codes and ``begins`` the bit of every 256th id. Blocks
  are decoded independently of each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.byte_vocabulary import ByteVocabulary, read_vocabulary
from tallyloom.llm.huffman import HuffmanCode, code_lengths
from tallyloom.llm.texts import in_chunks, pick
from tallyloom.session import run_dir

BLOCK_IDS = 65_536  # a block ends with the document that reaches this many


def _encode_in_order(docs: DataFrame, vocabulary: ByteVocabulary, end_id: int) -> DataFrame:
    """Each document's ids, its task and the ids before it in that task, by ascending doc_id.

    Every task ends with a row that has nothing but ``counts``: how often each id occurred in it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, counts = TaskContext.get().partitionId(), 0, np.zeros(0, np.int64)
        for batch in batches:
            row = 0
            for texts in in_chunks(batch.column("text")):
                encoded = [shared.value.encode(text) for text in texts]
                sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
                ids = [np.append(own, end) for own in encoded]
                seen = np.bincount(np.concatenate(ids), minlength=len(counts))
                seen[: len(counts)] += counts
                counts = seen
                columns = [
                    batch.column("doc_id").slice(row, len(texts)),
                    np.full(len(texts), part), before + np.cumsum(sizes) - sizes, sizes,
                    [own.astype("<u4").tobytes() for own in ids], [None] * len(texts),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                row += len(texts)
                before += int(sizes.sum())
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip([None] * 5 + [counts.tobytes()], types)], names)

    names = ["doc_id", "part", "before", "n", "ids", "counts"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    rows = pick(docs, doc_id="doc_id", text="text").select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, "doc_id long, part int, before long, n long, ids binary, counts binary")


def _count_ids(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs; as many entries as the vocabulary has at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                seen = np.frombuffer(counts.as_py(), np.int64).copy()
                low, total = sorted((seen, total), key=len)
                total[: len(low)] += low
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counted = tokens.where("counts IS NOT NULL").select("counts").mapInArrow(count, "id long, n long")
    return {r["id"]: r["n"] for r in counted.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def write_token_files(docs: DataFrame, path: str, vocabulary: ByteVocabulary, end_id: int) -> None:
    """Write the ids of every document, each followed by ``end_id``, to the new folder ``path``.

    Documents go by ascending ``doc_id``; null comes first, and rows of one ``doc_id`` stay
    apart, in any order. A null text has the end id only. An empty table gives empty files.
    """
    spark = docs.sparkSession
    working = run_dir(spark, "token-ids")
    # Encoding is the dear part; its result is read twice.
    _encode_in_order(docs, vocabulary, end_id).write.option("compression", "zstd").parquet(working)
    tokens = spark.read.parquet(working)
    counts = _count_ids(tokens)
    tokens = tokens.where("ids IS NOT NULL").drop("counts")
    by_id = np.zeros(max(counts, default=0) + 1, np.int64)
    by_id[list(counts)] = list(counts.values())
    lengths = code_lengths(by_id)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        list(zip(used.tolist(), lengths[used].tolist())), "id int, bits int"
    ).coalesce(1).write.parquet(f"{path}/code")

    # One row for each task of the first step.
    parts = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("n")).orderBy("part").collect()
    first = dict(zip([p["part"] for p in parts], np.cumsum([0] + [p["n"] for p in parts]).tolist()))
    shared = spark.sparkContext.broadcast((HuffmanCode(lengths), first))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, first = shared.value
        begin, docs, sizes, ids = None, [], [], []

        def block() -> pa.RecordBatch:
            data, begins = code.encode(np.concatenate(ids))
            columns = [[begin], [docs], [sizes], [data], [begins.tolist()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["start", "doc_ids", "sizes", "data", "begins"]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32())]
        for batch in batches:
            starts = [first[p] + b for p, b in zip(batch["part"].to_pylist(), batch["before"].to_pylist())]
            for start, doc, own in zip(starts, batch["doc_id"].to_pylist(), batch["ids"]):
                # A new block when this one is full, or when the rows go on in another file.
                if docs and (sum(sizes) >= BLOCK_IDS or start != begin + sum(sizes)):
                    yield block()
                    docs, sizes, ids = [], [], []
                if not docs:
                    begin = start
                docs.append(doc)
                ids.append(np.frombuffer(own.as_py(), "<u4").astype(np.int64))
                sizes.append(len(ids[-1]))
        if docs:
            yield block()

    schema = "start long, doc_ids array<long>, sizes array<int>, data binary, begins array<int>"
    # Tasks get the staged files in any order; blocks go back to their places, a share to each file.
    files, total = max(1, len(parts)), max(1, sum(p["n"] for p in parts))
    share = F.floor(F.col("start") * files / total).cast("int")
    blocks = tokens.mapInArrow(pack, schema).repartitionById(files, share).sortWithinPartitions("start")
    blocks.write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned
    32-bit integers, the end id included.
    """
    code = spark.read.parquet(f"{path}/code").collect()  # no more rows than the vocabulary has
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.int64)
    for r in code:
        lengths[r["id"]] = r["bits"]
    shared = spark.sparkContext.broadcast(HuffmanCode(lengths))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, docs, sizes, data, begins = (column[i] for column in batch.columns)
                sizes = sizes.values.to_numpy().astype(np.int64)
                ids = shared.value.decode(data.as_py(), begins.values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.values,
                        pa.array(start.as_py() + ends - sizes),
                        pa.array(sizes),
                        pa.array([raw[4 * (e - s) : 4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def run_store_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids to token files and check what is read back from them."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, vocabulary, end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
