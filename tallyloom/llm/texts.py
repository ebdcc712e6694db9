"""Helpers for running code on batches of texts and for naming columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

# Texts of one call together; numpy's working memory is some tens of times as much.
CHARS_AT_ONCE = 500_000


def in_chunks(texts: pa.Array, chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Lists of whole texts of about ``chars`` characters together; null counts as empty."""
    chunk: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        chunk.append(text)
        size += len(text) + 1
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def list_array(sizes: Sequence[int], values: pa.Array) -> pa.ListArray:
    """An array of lists from their sizes and all their values in order."""
    offsets = pa.array([0, *sizes], pa.int64()).to_numpy().cumsum()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def position(names: Sequence[str], name: str) -> int:
    """The place of the column ``name``: of the exact name if it is there, else of another case."""
    return names.index(name) if name in names else [n.lower() for n in names].index(name.lower())


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns called ``c0``, ``c1`` and so on, which never clash."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under new names: ``pick(df, id="doc_id")``.

    Columns are found by their exact name first and by position after that, so columns that
    differ in case only, or stand twice, do no harm. The first column of a name counts.
    """
    plain = numbered(df)
    return plain.select(*[plain[f"c{position(df.columns, old)}"].alias(new) for new, old in columns.items()])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
