"""The ``tokenizers`` library behind a memory of pieces, for byte-level BPE vocabularies."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tallyloom.llm.pieces import PieceMemo


class LibraryTokenizer:
    """Gives the ids that the library gives for whole texts, without added special tokens.

    The library sees each distinct piece about once. That is safe for vocabularies whose
    pre-tokenizer is the byte-level one, since ids never span its pieces. A text that holds
    the string of a special token goes to the library whole.
    """

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task slots share the cores already
        self.json = json
        self.tokenizer = Tokenizer.from_str(json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = PieceMemo(self._encode_pieces)

    def __reduce__(self):
        return LibraryTokenizer, (self.json,)

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        whole = [i for i, text in enumerate(texts) if any(s in text for s in self.special)]
        if not whole:
            return self.memo.encode_texts(texts)
        plain = list(texts)
        for i in whole:
            plain[i] = ""
        out = self.memo.encode_texts(plain)
        for i, ids in zip(whole, self._encode_pieces([texts[i] for i in whole])):
            out[i] = ids
        return out


def read_tokenizer(path: str) -> LibraryTokenizer:
    with open(path, encoding="utf-8") as file:
        return LibraryTokenizer(file.read())
