"""Byte-level BPE: text to token ids with byte offsets, and back.

Texts are split by the scan of :mod:`pieces`; each distinct piece is merged once per task
slot and remembered. Offsets say at which byte of the text a token begins, so that any run
of tokens can be decoded and placed on its own.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.byte_vocabulary import slices
from tallyloom.llm.pieces import PieceMemo
from tallyloom.llm.texts import CHARS_AT_ONCE, in_chunks, list_array, pick

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, which is the id, from lines of Base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbours of lowest rank, leftmost first, until no pair has a rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    if len(piece) > 100:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    rank = ranks.get
    pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs:
        lowest = min(pairs)
        if lowest == none:
            break
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same in n log n steps, for pieces such as a long run of one letter."""
    size = len(piece)
    end = list(range(1, size + 1))  # of the part that begins here; 0 once it is merged away
    before = list(range(-1, size - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < size and (rank := ranks.get(piece[start : end[middle]])) is not None:
            heapq.heappush(queue, (rank, start, end[middle]))

    for i in range(size - 1):
        offer(i)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class Codec:
    """A vocabulary with its tables and the memory of merged pieces, for one Python process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.memo = PieceMemo(self._merge_all)

    def __reduce__(self):
        return Codec, (self.ranks,)

    def _merge_all(self, pieces: list[str]) -> list[bytes]:
        return [np.array(merge(piece.encode(), self.ranks), "<u4").tobytes() for piece in pieces]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the byte of its text at which each token begins, and the ids per text.

        A very long text is split into pieces a part at a time.
        """
        encoded = self.memo.encode_texts(["" if len(text) > CHARS_AT_ONCE else text for text in texts])
        for i, text in enumerate(texts):
            if len(text) > CHARS_AT_ONCE:
                encoded[i] = b"".join(self.memo.encode_texts([part])[0] for part in slices(text, CHARS_AT_ONCE))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        begins = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        first = np.append(begins, 0)[np.cumsum(counts) - counts]
        return ids, begins - np.repeat(first, counts), counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of a run of tokens, each at its place, counted from the first token's."""
        if not len(ids):
            return b""
        sizes = self.sizes[ids]
        place = offsets.astype(np.int64) - int(offsets[0])
        out = np.zeros(int(place[-1] + sizes[-1]), np.uint8)
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(place, sizes) + within] = self.bytes[np.repeat(self.starts[ids], sizes) + within]
        return out.tobytes()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids``, ``offsets``, ``decoded`` and ``intact`` of every row of ``docs``.

    ``ranks`` maps each token's bytes to its id and must hold all single bytes; it goes to the
    executors as a broadcast of a few MB, whatever the size of the data. ``offsets`` are the
    bytes of the UTF-8 text at which the tokens begin, ``decoded`` the bytes that the ids and
    offsets give back, and ``intact`` says whether they are the text's.

    Rows are taken as they come: null and repeated ``doc_id`` stay, a null text counts as
    empty, further columns are left out, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codec(ranks))
    rows = pick(docs, doc_id="doc_id", text="text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            row = 0
            for texts in in_chunks(batch["text"]):
                ids, offsets, counts = codec.encode(texts)
                ends = np.cumsum(counts)
                decoded = [codec.decode(ids[e - n : e], offsets[e - n : e]) for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(texts)),
                        list_array(counts, pa.array(ids)),
                        list_array(counts, pa.array(offsets, pa.int32())),
                        pa.array(decoded, pa.binary()),
                        pa.array([d == text.encode() for d, text in zip(decoded, texts)], pa.bool_()),
                    ],
                    ["doc_id", "ids", "offsets", "decoded", "intact"],
                )
                row += len(texts)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, offsets array<int>, decoded binary, intact boolean")


def run_encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
