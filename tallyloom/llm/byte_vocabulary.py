"""Byte-level BPE vocabularies of the ``tokenizers`` library, merged by ``tiktoken``.

Both libraries give the same ids where a vocabulary numbers its tokens in the order of its
merges, which is checked; ``tiktoken`` is two to three times as fast on prose. Texts with the
string of a special token, or with very long pieces, still go to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Splits as the byte-level pre-tokenizer does, whose own pattern backtracks more.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

SLICE_CHARS = 1_000_000
LONG_PIECE = 5_000  # characters; tiktoken's time grows with the square of a piece's length

# Pieces begin with a blank or hold nothing else, and letters and numbers don't stand in one piece
# with points, so a piece ends here whatever follows.
_PIECE_END = re.compile(r"[^\W_](?=[ \n.,。，])")


def slices(text: str, chars: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``chars`` characters whose ids together are the text's.

    A part goes on until a place is found at which a piece is sure to end.
    """
    begin = 0
    while len(text) - begin > chars:
        end = _PIECE_END.search(text, begin + chars)
        if not end:
            break
        yield text[begin : end.end()]
        begin = end.end()
    yield text[begin:]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it can be seen, else the next from 256 on."""
    seen = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteVocabulary:
    """Gives the ids that ``tokenizers`` gives for whole texts, without added special tokens."""

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task slots share the cores already
        self.text = text
        self.library = Tokenizer.from_str(text)
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special = list(special)
        described = json.loads(text)
        letters = _byte_letters()
        vocabulary = {k: v for k, v in described["model"]["vocab"].items() if k not in self.special}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in described["model"]["merges"]]
        split = described["pre_tokenizer"]
        if (
            split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)
            or described["normalizer"] or [vocabulary[m] for m in merged] != list(range(256, 256 + len(merged)))
        ):
            raise ValueError("not a byte-level vocabulary that is numbered in the order of its merges")
        # Without special tokens to look for, tiktoken stops its search at every character.
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __reduce__(self):
        return ByteVocabulary, (self.text,)

    def _has_long_piece(self, text: str) -> bool:
        if len(text) <= LONG_PIECE:
            return False
        words = text.split()
        blanks = len(text) - sum(map(len, words)) - len(words)
        return blanks > LONG_PIECE or max(map(len, words), default=0) > LONG_PIECE

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = [
            np.array(self.library.encode(part, add_special_tokens=False).ids, np.uint32)
            if self._has_long_piece(part)
            else self.fast.encode_to_numpy(part, disallowed_special=())
            for part in slices(text)
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_vocabulary(path: str) -> ByteVocabulary:
    with open(path, encoding="utf-8") as file:
        return ByteVocabulary(file.read())
