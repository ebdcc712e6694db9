"""Finding and blanking out secrets in texts.

Keywords are found in one pass over a text by an Aho-Corasick automaton; a pattern is then
tried only where its keyword stands. Long hexadecimal strings have no keyword: each covers
two neighbouring positions divisible by 8, so only those are looked at first. Tokens that
carry a checksum count only if it is right.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.texts import in_chunks, pick

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
# Tokens of code hosts and package registries: a prefix, 30 random characters, and the
# CRC32 of those in six base-62 digits.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16

# Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _accepted(kind: str, match: re.Match[bytes]) -> bool:
    if kind == "assign":
        return len(match[2]) >= MIN_ASSIGNED
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    value = 0
    for digit in match[2]:
        value = value * 62 + _DIGITS.index(digit)
    return value == zlib.crc32(match[1])


def _hex_spans(data: bytes) -> Iterator[tuple[int, int]]:
    every_8th = np.frombuffer(data, np.uint8)[::8]
    is_hex = ((every_8th >= 48) & (every_8th <= 57)) | ((every_8th >= 97) & (every_8th <= 102))
    done = 0
    for at in (np.flatnonzero(is_hex[:-1] & is_hex[1:]) * 8).tolist():
        if at < done:
            continue
        end = HEX.match(data, at).end()
        start = at
        while start > 0 and HEX.match(data, start - 1, start):
            start -= 1
        done = end
        if end - start >= MIN_HEX:
            yield start, end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, in code points, by start and then by kind.

    Matches of one kind do not overlap; the leftmost goes first, also if it proves too short.
    """
    # One byte for each code point. No pattern has a character beyond ASCII.
    data = text.encode("latin-1", "replace")
    found = [("hex", start, end) for start, end in _hex_spans(data)]
    done = dict.fromkeys(_PATTERNS, 0)
    for last, (kind, size) in _automaton().iter(data.lower().decode("latin-1")):
        start = last + 1 - size
        if start >= done[kind] and (match := _PATTERNS[kind].match(data, start)):
            done[kind] = match.end()
            if _accepted(kind, match):
                found.append((kind, *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _secret_spans(text: Column) -> Column:
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        names = ("kind", "start", "end")
        for batch in batches:
            found = [
                [dict(zip(names, span)) for span in find_secrets(text)] for texts in in_chunks(batch) for text in texts
            ]
            yield pa.array(found, kind)

    return spans(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row; no spans for a null text.

    Null and repeated ids stay, other columns are left out, and an empty table gives none.
    """
    rows = pick(docs, doc_id="doc_id", text="text")
    return rows.select("doc_id", _secret_spans(F.col("text")).alias("spans"))


def redact(text: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret, and what overlaps it, replaced by ``mark``; null stays null."""

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for value in batch:
                text = value.as_py()
                kept, at = [], 0
                for _, start, end in find_secrets(text or ""):
                    if start >= at:
                        kept += [text[at:start], mark]
                    at = max(at, end)
                out.append("".join(kept) + text[at:] if kept else text)
            yield pa.array(out, pa.string())

    return redacted(text)


def run_scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of all documents: counts, places, and a digest of the patterned ones' places."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
