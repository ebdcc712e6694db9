"""Fill-in-the-middle documents: a model learns to fill a gap from what stands around it.

Two cuts divide a text into prefix, middle and suffix, which are put together in another
order behind marks. No task holds a whole document for that. Texts are dealt out in short
pieces, each with the place it takes in the output; Spark sorts the pieces of a document by
that place, and whoever reads them in order, such as a running digest, has the output text.
Restoring a text takes the marks off the output and sorts its pieces once more.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.texts import pick

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The parts of a text in the order in which each form has them; what a plain text has is its own.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

PIECE_CHARS = 4_096
ROWS_AT_ONCE = 2_048  # pieces in one batch

# One document: rows with equal ids and texts are told apart by the task that read them and
# by how many equal ones it had read before.
DOCUMENT = ["doc_id", "text_hash", "part", "copy"]
FACTS = ["n", "prefix_chars", "middle_chars"]


def cut_texts(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id``, ``text``, its length ``n``, its ``form``, and the characters before either cut.

    All choices hang on a digest of ``seed`` and ``doc_id`` alone. A text stays plain if it is
    empty or holds one of the marks. A null ``doc_id`` counts as an empty one here.
    """
    rows = pick(docs, doc_id="doc_id", text="text").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    n = F.char_length("text").cast("long")
    cuts = [draws[0] % (n + 1), draws[1] % (n + 1)]
    plain = (n == 0) | (draws[2] % 100 >= 100 - plain_percent)
    for mark in SECTIONS:
        plain |= F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    return rows.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), n.alias("n"), form.alias("form"),
        F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"),
    )


def _output_pieces(text: str, form: str, first: int, second: int) -> Iterator[str]:
    """The output text from left to right; a mark begins the piece that follows it."""
    sections = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    for mark in FORMS.get(form, ("",)):
        begin, end = sections.get(mark, (0, len(text)))
        for at in range(begin, max(end, begin + 1), PIECE_CHARS):
            yield (mark if at == begin else "") + text[at : min(at + PIECE_CHARS, end)]


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows, pieces, places, copies = [], [], [], []

        def ready() -> pa.RecordBatch:
            own = batch.take(pa.array(rows, pa.int64()))
            closing = pa.array([p is None for p in pieces])
            prefix = pc.if_else(pc.equal(own["form"], "plain"), None, own["first"])
            middle = pc.subtract(own["second"], prefix)
            facts = [pc.if_else(closing, fact, None) for fact in (own["n"], prefix, middle)]
            columns = [
                own["doc_id"], own["text_hash"], pa.array([part] * len(rows), pa.int32()), pa.array(copies, pa.int64()),
                pa.array(places, pa.int64()), own["form"], pa.array(pieces, pa.string()), *facts,
            ]
            return pa.RecordBatch.from_arrays(columns, [*DOCUMENT, "place", "form", "piece", *FACTS])

        columns = [batch[c] for c in ("doc_id", "text_hash", "text", "form", "first", "second")]
        for row in range(batch.num_rows):
            doc_id, text_hash, text, form, first, second = (c[row].as_py() for c in columns)
            copy = seen[doc_id, text_hash]
            seen[doc_id, text_hash] += 1
            place = 0
            for place, piece in enumerate([*_output_pieces(text, form, first, second), None]):
                rows.append(row)
                pieces.append(piece)
                places.append(place)
                copies.append(copy)
                if len(rows) == ROWS_AT_ONCE:
                    yield ready()
                    rows, pieces, places, copies = [], [], [], []
        yield ready()


def fill_in_middle(docs: DataFrame, **choices: int) -> DataFrame:
    """The output text of every document in pieces, in order, each document within one partition.

    ``choices`` are those of ``cut_texts``. A row has the document (``DOCUMENT``), its
    ``form``, and the ``piece`` at ``place``. Behind the last piece comes a closing row without
    one, which has the text's length ``n`` and, unless the form is plain, ``prefix_chars`` and
    ``middle_chars``.

    Null texts are empty ones. Rows with a null or repeated ``doc_id``, and rows that are equal
    in all, are documents of their own. Further columns are left out, and an empty table gives
    an empty one.
    """
    cut = cut_texts(docs, **choices)
    others = T.StructType.fromDDL(
        "text_hash long, part int, copy long, place long, form string, piece string, n long, prefix_chars long, middle_chars long"
    )
    schema = T.StructType([cut.schema["doc_id"], *others])
    return cut.mapInArrow(_emit, schema).repartition(*DOCUMENT).sortWithinPartitions(*DOCUMENT, "place")


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of ``fill_in_middle`` in the order of the original texts, without marks.

    Only the outputs and their forms are used. Documents stay in their partitions, so the
    pieces are sorted again but not moved.
    """

    def unmark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section = 0
        for batch in batches:
            texts, sections = [], []
            for piece, form in zip(batch["piece"].to_pylist(), batch["form"].to_pylist()):
                if piece is None:
                    section = len(SECTIONS)
                elif form == "plain":
                    section = 0
                elif piece[:3] in SECTIONS:
                    section, piece = SECTIONS[piece[:3]], piece[3:]
                texts.append(piece)
                sections.append(section)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"piece": pa.array(texts, pa.string()), "section": pa.array(sections, pa.int32())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType(pieces.schema.fields + [T.StructField("section", T.IntegerType())])
    ordered = pieces.mapInArrow(unmark, schema).sortWithinPartitions(*DOCUMENT, "section", "place")
    return ordered.drop("section")


def with_digest(pieces: DataFrame, name: str) -> DataFrame:
    """Add ``name``: on each closing row, the SHA-256 of the document's pieces as they come."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = hashlib.sha256()
        for batch in batches:
            digests = []
            for piece in batch["piece"].cast(pa.binary()).to_pylist():
                if piece is None:
                    digests.append(running.hexdigest())
                    running = hashlib.sha256()
                else:
                    digests.append(None)
                    running.update(piece)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, name])

    return pieces.mapInArrow(digest, T.StructType(pieces.schema.fields + [T.StructField(name, T.StringType())]))


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's output, and of the text restored from it."""
    output = with_digest(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")), "output_sha256")
    texts = with_digest(restored(output), "restored_sha256")
    return texts.where("piece IS NULL").select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
