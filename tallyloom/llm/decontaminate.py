"""Finding benchmark passages in documents, small edits included.

If a passage of m bytes is found with k edits, the two share at least m - q + 1 - k * q
substrings of length q, all on diagonals (place in the text minus place in the passage) that
lie within k of each other. So shared substrings are counted in diagonal bands of width 2k
that overlap by half; only bands that reach the bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.texts import in_chunks, pick

Q = 8
EDIT_SHARE = 0.1
# Benchmark text that the executors hold at once; a larger benchmark takes several passes.
BLOCK_BYTES = 4_000_000
_GAP = bytes(16)
_FOLD = bytes(ord(" ") if chr(i).isspace() and i < 128 else ord(chr(i).lower()) if i < 128 else i for i in range(256))
_FILTER_BITS = 20


def _folded(text: str) -> bytes:
    """UTF-8 with small ASCII letters and plain spaces, byte for byte."""
    return text.encode().translate(_FOLD)


def _grams(data: bytes) -> np.ndarray:
    """The Q bytes from each place on, as one number."""
    return np.ndarray(max(0, len(data) - Q + 1), "<u8", data, strides=(1,)) if len(data) >= Q else np.zeros(0, "<u8")


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def align(passage: bytes, text: bytes) -> tuple[int, int]:
    """The fewest edits that turn ``passage`` into some part of ``text``, and where that part ends.

    Only diagonals on which the whole passage fits into ``text`` are considered.
    """
    diagonals = len(text) - len(passage) + 1
    if diagonals < 1:
        return len(passage), len(text)
    letters = np.frombuffer(text, np.uint8)
    steps = np.arange(diagonals)
    edits = np.zeros(diagonals, np.int64)
    for i, letter in enumerate(passage):
        after = edits + (letters[i : i + diagonals] != letter)
        after[:-1] = np.minimum(after[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(after - steps) + steps
    best = int(edits.argmin())
    return int(edits[best]), best + len(passage)


class PassageIndex:
    """All substrings of length Q of a block of passages, with their places.

    Passages of under Q bytes prove nothing about a document and are never reported.
    """

    def __init__(self, passages: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.passages, self.edit_share = passages, edit_share
        self.folded = [_folded(text) for _, text in passages]
        sizes = np.array([len(p) for p in self.folded], np.int64)
        # No more edits than leave at least one shared substring to look for.
        self.budget = np.clip(np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q), 0, None)
        self.bound = sizes - Q + 1 - self.budget * Q
        grams = [_grams(p) for p in self.folded]
        counts = [len(g) for g in grams]
        every = np.concatenate([*grams, np.zeros(0, "<u8")])
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.owner = np.repeat(np.arange(len(passages)), counts)[order]
        self.place = np.concatenate([*map(np.arange, counts), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slots(self.grams)] = True

    def __reduce__(self):
        return PassageIndex, (self.passages, self.edit_share)

    def _bands(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Passages and diagonals where bands of that passage's width reach its bound."""
        grams = _grams(data)
        at = np.flatnonzero(self.filter[_slots(grams)])
        if not len(at) or not len(self.grams):
            return
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        times = self.times[found]
        nth = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[found], times) + nth
        owner = self.owner[entry]
        longest = max(map(len, self.folded))
        diagonal = np.repeat(at, times) - self.place[entry] + longest
        half = np.maximum(self.budget[owner], 1)
        room = len(data) + longest + 2
        halves, counts = np.unique(owner * room + diagonal // half, return_counts=True)
        following = np.append(np.where(np.diff(halves) == 1, counts[1:], 0), 0)
        for key in halves[counts + following >= self.bound[halves // room]].tolist():
            passage = key // room
            yield passage, key % room * max(int(self.budget[passage]), 1) - longest

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text: passage id, start and end in characters, and edits, best match of each."""
        folded = [_folded(text) for text in texts]
        data = _GAP.join([*folded, b""])
        ends = np.cumsum([len(f) + len(_GAP) for f in folded])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for passage, diagonal in self._bands(data):
            wanted, budget = self.folded[passage], int(self.budget[passage])
            # The text in which most of the band lies.
            doc = int(np.searchsorted(ends, diagonal + budget + len(wanted) // 2, side="right"))
            for own in {max(0, doc - 1), min(doc, len(texts) - 1), min(doc + 1, len(texts) - 1)}:
                text, origin = folded[own], int(ends[own]) - len(folded[own]) - len(_GAP)
                low = diagonal - budget - origin
                high = diagonal + 3 * max(budget, 1) + len(wanted) - origin
                if high <= 0 or low >= len(text):
                    continue
                # Bytes that no text has stand in for what lies beyond the text's ends.
                before = max(0, -low)
                part = b"\xff" * before + text[max(0, low) : high]
                part = part.ljust(high - low, b"\xff")
                if (exact := part.find(wanted)) >= 0:
                    match = (0, low + exact, low + exact + len(wanted))
                else:
                    edits, end = align(wanted, part)
                    if edits > budget:
                        continue
                    # Against the reversed text, the alignment ends where the match begins.
                    back = align(wanted[::-1], part[max(0, end - len(wanted) - budget) : end][::-1])[1]
                    match = (edits, max(0, low + end - max(back, 1)), min(len(text), low + end))
                best[own, passage] = min(best.get((own, passage), match), match)
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for (own, passage), (edits, start, end) in sorted(best.items()):
            chars = [len(texts[own].encode()[:byte].decode(errors="ignore")) for byte in (start, end)]
            out[own].append((self.passages[passage][0], *chars, edits))
        return out


def passage_indexes(benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> Iterator[PassageIndex]:
    """The passages of ``benchmark`` (``item_id``, ``text``) in blocks of bounded size.

    Repeated rows count once; rows with a null id or text are left out.
    """
    rows = pick(benchmark, id="item_id", text="text").select(F.col("id").cast("long"), "text").dropna().distinct()
    block: list[tuple[int, str]] = []
    size = 0
    for row in rows.toLocalIterator():
        block.append((row["id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield PassageIndex(sorted(block), edit_share)
            block, size = [], 0
    yield PassageIndex(sorted(block), edit_share)


def leaks(spark: SparkSession, text: Column, index: PassageIndex) -> Column:
    """``array<struct<item_id, start, end, edits>>``: the passages of ``index`` in each text."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<item_id: long, start: int, end: int, edits: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("item_id", "start", "end", "edits")
        fields = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        for batch in batches:
            found = [
                [dict(zip(names, match)) for match in matches]
                for texts in in_chunks(batch)
                for matches in shared.value.find(texts)
            ]
            yield pa.array(found, pa.list_(pa.struct(list(zip(names, fields)))))

    return find(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row for each document and benchmark passage found in it.

    ``doc_id``, ``item_id``, the match's ``start`` and ``end`` in characters, and its ``edits``,
    at most ``edit_share`` of the passage's bytes. Documents are taken row by row: null and
    repeated ids stay, null and empty texts hold nothing, and empty tables give an empty one.
    """
    rows = pick(docs, doc_id="doc_id", text="text")
    found = None
    for index in passage_indexes(benchmark, edit_share):
        matches = leaks(docs.sparkSession, F.col("text"), index)
        part = rows.select("doc_id", F.inline(matches))
        found = part if found is None else found.unionAll(part)
    return found


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
