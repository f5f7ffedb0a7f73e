"""Token ids of texts by a tokenizer file, with a bounded memory of words seen."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

REMEMBERED = 1_000_000
"""Words whose ids a Python worker remembers; beyond that it starts afresh."""


class Encoder(dict):
    """Texts to token ids as little-endian unsigned 32-bit numbers.

    Tokenizers that drop white space encode every word by itself, and most words
    of a corpus repeat, so their ids are remembered. Others get the whole text.
    """

    def __init__(self, specification: str) -> None:
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(specification)
        special = [t["content"] for t in json.loads(specification).get("added_tokens", [])]
        self.endings = bytes(c for c in b".,;:!?#*$%&|" if chr(c) not in "".join(special))
        self.special = re.compile("|".join(map(re.escape, special)).encode() or b"(?!)", re.I)
        self.any_case = self._ids("ABC Xyz") == self._ids("abc xyz")
        self.by_word = self._ids("a1, b.\nc") == b"".join(map(self._ids, ("a", "1", ",", "b", ".", "c")))
        self.model = self.tokenizer.model
        #: Words of plain lower-case letters need no normalizing and splitting, if a few prove it.
        self.direct = self.by_word and all(self._ids(w) == self._plain(w) for w in ("a", "the", "unheardof", "xqzt"))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, word: str) -> bytes:
        return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        core, plain = word.rstrip(self.endings), word.lower() if self.any_case else word
        if len(core) < len(word) and core and core.decode().lower()[-1].isalnum():  # a capital may leave a mark that joins the ending
            ids = self[core] + self[word[len(core):]]
        elif plain != word and not self.special.search(word):
            ids = self[plain]
        else:
            ids = (self._plain if self.direct and word.isalpha() and word.islower() else self._ids)(word.decode())
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._ids(text.decode())
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def encoder(specification: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content."""
    return Encoder(specification)
