"""Packing documents into sequences of a fixed number of tokens, with hardly any padding.

Every task packs the documents it reads as they come. It keeps a fixed number of sequences
open and puts a document where it fits best. If it fits nowhere, the fullest open sequence is
filled up with the document's beginning and closed, and the rest looks for a place again. So a
document is cut only when it must be, and memory does not grow with the table. What is still
open when a task ends is laid end to end over all tasks and cut into sequences.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.byte_vocabulary import ByteVocabulary, read_vocabulary
from tallyloom.llm.tables import saved
from tallyloom.llm.texts import pick

SEQUENCE_TOKENS = 2_048
OPEN_SEQUENCES = 64
FLUSH_TOKENS = 1 << 20

_FIELDS = ["doc_id", "start", "length", "doc_tokens", "part", "sequence", "offset", "ids"]


class Packer:
    """The open sequences of one task. A piece is (row, start, ids); ``offset`` follows from its place."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.rooms: list[tuple[int, int]] = []  # tokens free and number of each open sequence, ascending
        self.open: dict[int, list] = {}
        self.opened = 0

    def add(self, doc, ids: np.ndarray) -> Iterator[list]:
        """Place a document of at least one token; yields the sequences that it has filled."""
        start = 0
        while len(ids) - start >= self.size:
            yield [(doc, start, ids[start : start + self.size])]
            start += self.size
        while start < len(ids):
            rest = len(ids) - start
            at = bisect_left(self.rooms, (rest, -1))
            if at == len(self.rooms) and at < self.most:
                room, number = self.size, self.opened
                self.open[number] = []
                self.opened += 1
            else:
                # Where the rest fits nowhere, the fullest sequence takes its beginning.
                room, number = self.rooms.pop(at if at < len(self.rooms) else 0)
            taken = min(rest, room)
            self.open[number].append((doc, start, ids[start : start + taken]))
            start += taken
            if taken == room:
                yield self.open.pop(number)
            else:
                insort(self.rooms, (room - taken, number))

    def left(self) -> Iterator[list]:
        yield from self.open.values()


def _pack_partitions(docs: DataFrame, vocabulary: ByteVocabulary, end_id: int, size: int, most: int) -> DataFrame:
    """The pieces of every task's full sequences; those of open ones have no ``sequence``.

    The ``offset`` of the latter counts the tokens before it in all open sequences of the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = pick(docs, doc_id="doc_id", text="text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length int, doc_tokens long, part int, sequence long, offset long, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, packer = shared.value.encode, TaskContext.get().partitionId(), Packer(size, most)
        end, closed, out, held, types = np.array([end_id], np.uint32), 0, [], 0, None

        def note(pieces: list, sequence: int | None, offset: int) -> int:
            for (doc_id, doc_tokens), start, ids in pieces:
                out.append((doc_id, start, len(ids), doc_tokens, part, sequence, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            return offset

        def ready() -> pa.RecordBatch:
            columns = zip(*out) if out else [[] for _ in _FIELDS]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _FIELDS)

        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), end)
                for pieces in packer.add((doc_id, len(ids)), ids):
                    note(pieces, closed, 0)
                    closed += 1
                held += len(ids)
                if held >= FLUSH_TOKENS:
                    yield ready()
                    out, held = [], 0
        offset = 0
        for pieces in packer.left():
            offset = note(pieces, None, offset)
        if out:
            yield ready()

    return rows.mapInArrow(pack, schema)


def pack_documents(
    docs: DataFrame, vocabulary: ByteVocabulary, end_id: int, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """The ids of every document, each followed by ``end_id``, in sequences of ``size`` tokens.

    A row is a piece of a document: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id`` from 0, ``offset`` in that sequence, and ``ids``
    as little-endian unsigned 32-bit integers. The last tokens of all make sequences of a power
    of two, so no sequence needs padding.

    A null text has the end id only. Rows with a null or repeated ``doc_id`` are documents of
    their own, further columns are left out, and an empty table gives an empty one.
    """
    pieces = saved(_pack_partitions(docs, vocabulary, end_id, size, open_sequences), "packed")

    # One row for each task that packed: its full sequences, and its tokens in open ones.
    is_open = F.col("sequence").isNull()
    tasks = pieces.groupBy("part").agg(
        F.coalesce(F.max("sequence") + 1, F.lit(0)).alias("full"), F.coalesce(F.sum(F.when(is_open, F.col("length"))), F.lit(0)).alias("rest")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tasks = tasks.select(
        "part",
        F.coalesce(F.sum("full").over(before), F.lit(0)).alias("full_before"), F.sum("full").over(everywhere).alias("all_full"),
        F.coalesce(F.sum("rest").over(before), F.lit(0)).alias("rest_before"), F.sum("rest").over(everywhere).alias("all_rest"),
    )
    known = pieces.join(F.broadcast(tasks), "part")
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    full = known.where(~is_open).withColumn("sequence_id", F.col("full_before") + F.col("sequence")).select(*columns)

    # Open sequences lie end to end; they are cut at every multiple of the size, and what is
    # left behind the last one at the powers of two that it is made of.
    last = F.col("all_rest") - F.col("all_rest") % size
    powers = F.array(*[F.lit(1 << i) for i in reversed(range(size.bit_length()))])
    ends = F.transform(powers, lambda p: F.col("all_rest") - (F.col("all_rest") - last) % p)
    merged = known.where(is_open).withColumn("at", F.col("rest_before") + F.col("offset")).withColumn("end", F.col("at") + F.col("length"))
    merged = merged.withColumn("last", last).withColumn("small", F.array_distinct(F.filter(ends, lambda x: x > last)))
    multiple = (F.least(F.col("end") - 1, F.col("last")) / size).cast("long") * size
    cuts = F.concat(F.array("at", multiple), "small")
    cuts = F.array_sort(F.array_distinct(F.filter(cuts, lambda x: (x >= F.col("at")) & (x < F.col("end")))))
    merged = merged.withColumn("cuts", cuts).select("*", F.posexplode("cuts").alias("nth", "from"))
    merged = merged.withColumn("to", F.coalesce(F.get("cuts", F.col("nth") + 1), F.col("end")))
    passed = F.filter("small", lambda x: x <= F.col("from"))
    in_full = F.col("from") < F.col("last")
    begin = F.when(in_full, (F.col("from") / size).cast("long") * size).otherwise(F.greatest("last", F.coalesce(F.array_max(passed), F.lit(0))))
    number = F.when(in_full, (F.col("from") / size).cast("long")).otherwise((F.col("last") / size).cast("long") + F.size(passed))
    skipped = (F.col("from") - F.col("at")).cast("int")
    length = (F.col("to") - F.col("from")).cast("int")
    merged = merged.select(
        "doc_id", (F.col("start") + skipped).alias("start"), length.alias("length"), "doc_tokens",
        (F.col("all_full") + number).alias("sequence_id"), (F.col("from") - begin).alias("offset"),
        F.substring("ids", 4 * skipped + 1, 4 * length).alias("ids"),
    )
    return full.unionByName(merged)


def run_pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, and a checksum of its ids."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary, end_id=1)
    return packed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
