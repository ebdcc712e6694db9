"""Splitting text into pre-tokens without regular expressions.

Byte-level BPE never merges across the pieces of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A small automaton reads one symbol per character and tells before which characters a piece
begins. What a character does to the automaton is a function from state to state; composing
such functions is associative, so the states before all characters come from a blocked
prefix scan in numpy instead of a loop over characters.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

# Symbols. A blank that another blank (or the end) follows is BLANK; the last blank before
# other text is JOINING if it is a space, which belongs to the next piece, else LONE.
LETTER, NUMBER, OTHER, BLANK, JOINING, LONE, SHORT_SUFFIX, LONG_SUFFIX, END = range(9)
# States, named by what the piece that is being read holds so far. FRESH: nothing.
# LAST_1 and LAST_2: a contraction, with one or two letters to come.
FRESH, LETTERS, NUMBERS, OTHERS, BLANKS, JOINED, LAST_1, LAST_2 = range(8)

WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

_SEPARATOR = "\0"
_APOSTROPHE = ord("'")


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins before it."""
    if symbol == LETTER:
        if state in (LAST_2, LAST_1):
            return (LAST_1 if state == LAST_2 else FRESH), False
        return LETTERS, state not in (LETTERS, JOINED)
    if symbol == NUMBER:
        return NUMBERS, state not in (NUMBERS, JOINED)
    if symbol in (OTHER, SHORT_SUFFIX, LONG_SUFFIX):
        if state in (OTHERS, JOINED):
            return OTHERS, False
        return {OTHER: OTHERS, SHORT_SUFFIX: LAST_1, LONG_SUFFIX: LAST_2}[symbol], True
    if symbol == BLANK:
        return BLANKS, state != BLANKS
    return (JOINED if symbol == JOINING else FRESH), True


@functools.cache
def _character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter(
        (by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000
    )
    kinds[[ord(c) for c in WHITE_SPACE]] = BLANK
    return kinds


@functools.cache
def _transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols compute, numbered; the first nine are the symbols'.

    Returns ``compose[f, g]`` (first f, then g), ``apply[f, state]`` and ``begins[state, symbol]``.
    """
    functions = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
    numbers = {}
    for i, f in enumerate(functions):
        numbers.setdefault(f, i)
    for f in functions:  # grows while it is read, until nothing new comes up
        for g in functions[:9]:
            both = tuple(g[s] for s in f)
            if both not in numbers:
                numbers[both] = len(functions)
                functions.append(both)
    compose = np.array([[numbers[tuple(g[s] for s in f)] for g in functions] for f in functions], np.intp)
    begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])
    return compose, np.array(functions, np.intp), begins


def _symbols(points: np.ndarray, separators: np.ndarray) -> np.ndarray:
    kinds = _character_kinds()[points]
    kinds[separators] = END
    following = np.append(kinds[1:], END)
    last_blank = (kinds == BLANK) & (following != BLANK) & (following != END)
    symbols = kinds
    symbols[last_blank] = np.where(points[last_blank] == ord(" "), JOINING, LONE)
    quotes = np.flatnonzero(points == _APOSTROPHE)
    if len(quotes):
        padded = np.append(points, [0, 0])
        first, second = padded[quotes + 1], padded[quotes + 2]
        symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (first == ord(a)) & (second == ord(b))
        symbols[quotes[long]] = LONG_SUFFIX
    return symbols


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before every symbol, by a prefix scan over rows of symbols."""
    compose, apply, _ = _transition_functions()
    n, size = len(symbols), len(compose)
    width = min(n, 256)
    rows = -(-n // width)
    # One column for each row of text, so that a step works on contiguous memory.
    steps = np.full(rows * width, END, np.uint8)
    steps[:n] = symbols
    steps = np.ascontiguousarray(steps.reshape(rows, width).T)
    flat = compose.astype(np.uint8).ravel()
    so_far = np.empty((width, rows), np.uint8)
    so_far[0] = steps[0]
    for i in range(1, width):
        so_far[i] = flat[so_far[i - 1] * np.uint8(size) + steps[i]]
    entry = np.empty(rows, np.uint8)
    state, states_after = FRESH, apply.tolist()
    for row, whole in enumerate(so_far[-1].tolist()):
        entry[row] = state
        state = states_after[whole][state]
    states = np.empty((width, rows), np.uint8)
    states[0] = entry
    states[1:] = apply.astype(np.uint8).ravel()[so_far[:-1] * np.uint8(8) + entry]
    return states.T.ravel()[:n]


def piece_bounds(texts: Sequence[str]) -> list[list[int]]:
    """For each text, where its pieces begin, and last its length. Only [0] for an empty text."""
    if not texts:
        return []
    joined = _SEPARATOR.join(texts) + _SEPARATOR
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    separators = np.cumsum(sizes) - 1
    symbols = _symbols(points, separators)
    begins = _transition_functions()[2].ravel()
    starts = np.flatnonzero(begins[_states_before(symbols) * np.uint8(9) + symbols])
    # A piece begins at each separator, which is where its text ends.
    ends = np.searchsorted(starts, separators) + 1
    counts = np.diff(ends, prepend=0)
    local = (starts - np.repeat(separators + 1 - sizes, counts)).tolist()
    return [local[end - count : end] for end, count in zip(ends.tolist(), counts.tolist())]


class PieceMemo:
    """Remembers the ids of pieces, so that each distinct piece is encoded about once.

    ``encode`` takes a list of distinct pieces and gives the ids of each as little-endian
    unsigned 32-bit integers. Beyond ``limit`` pieces the older half is forgotten, which
    costs time only.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def encode_texts(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as ``encode`` gives them."""
        bounds = piece_bounds(texts)
        get = self.known.get
        found = [[get(text[a:b]) for a, b in zip(at, at[1:])] for text, at in zip(texts, bounds)]
        gaps = [
            (ids, i, text[at[i] : at[i + 1]])
            for text, at, ids in zip(texts, bounds, found)
            if None in ids
            for i, known in enumerate(ids)
            if known is None
        ]
        if gaps:
            missing = list({piece for _, _, piece in gaps})
            self.known.update(zip(missing, self.encode(missing)))
            for ids, i, piece in gaps:
                ids[i] = self.known[piece]
            if len(self.known) > self.limit:
                self.known = dict(list(self.known.items())[self.limit // 2 :])
        return [b"".join(ids) for ids in found]
