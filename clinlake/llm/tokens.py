"""Token ids of texts, word by word, with a tokenizer that drops white space."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

_KNOWN_WORDS = 1_200_000  # words whose ids a Python worker remembers before it starts anew
_encoders: dict[str, WordEncoder] = {}


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Encodes a text as its space-separated pieces and remembers the ids of each piece.

    Right for tokenizers that drop white space and never join letters with punctuation.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in (".", ",") and piece[:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if len(self) > _KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON definition, kept for the worker's next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
