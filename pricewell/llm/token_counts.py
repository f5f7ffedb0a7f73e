"""Token counts by greedy longest match, in one pass over each word.

A vocabulary becomes a trie with failure links. When a word leaves the trie, the
link of the node leads to where matching goes on, and the number of tokens
completed on the way was computed beforehand. Counting thus reads each byte
once and never builds the pieces.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.words import texts

REMEMBERED = 500_000
"""Words whose counts a Python worker remembers; beyond that it starts afresh."""
END = 256
"""Symbol after the last byte of a word, which word-end pieces contain."""


class PieceCounter(dict):
    """Number of greedy longest-match pieces of a word, given as UTF-8 text."""

    def __init__(self, pieces: Iterable[tuple[int, ...]], words: str = r"\S+") -> None:
        super().__init__()
        self.words = regex.compile(words)
        self.children: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    whole[len(self.children)] = False
                    self.children.append({})
                node = self.children[node][symbol]
            whole[node] = True
        #: Where matching goes on when no child fits (-1: nowhere), and the pieces completed by going there.
        self.failure = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                back, popped = self.failure[parent], self.popped[parent]
                while back >= 0 and symbol not in self.children[back]:
                    popped += self.popped[back]
                    back = self.failure[back]
                if back >= 0:
                    self.failure[node], self.popped[node] = self.children[back][symbol], popped

    def count(self, symbols: Iterable[int]) -> int:
        """Pieces of a sequence of symbols; one for the whole if the vocabulary cannot cover it."""
        children, failure, popped = self.children, self.failure, self.popped
        node = total = 0
        for symbol in symbols:
            while symbol not in children[node]:
                if failure[node] < 0:
                    return 1
                total += popped[node]
                node = failure[node]
            node = children[node][symbol]
        while node:
            if failure[node] < 0:
                return 1
            total += popped[node]
            node = failure[node]
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.count([*word.encode(), END])
        return n

    def total(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words.findall(unicodedata.normalize("NFC", text).lower())))


def vocabulary_pieces(specification: str) -> Iterator[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary file with word-end marks, as byte values and END.

    Such files write a byte that is a printable character as that character, and
    the others as the characters from number 256 on.
    """
    model = json.loads(specification)["model"]
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)) - set(printable))
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    suffix = model.get("end_of_word_suffix") or ""
    for piece in model["vocab"]:
        ends = bool(suffix) and piece.endswith(suffix)
        body = piece.removesuffix(suffix) if ends else piece
        if all(c in value for c in body):
            yield (*(value[c] for c in body), *[END] * ends)


def word_rule(specification: str) -> str:
    """The pattern by which a vocabulary file splits texts into words; runs without white space if it names none."""
    rule = json.loads(specification).get("pre_tokenizer") or {}
    patterns = [r["pattern"]["Regex"] for r in rule.get("pretokenizers", [rule]) if "Regex" in r.get("pattern", {})]
    return patterns[0] if patterns else r"\S+"


@lru_cache(maxsize=1)
def counter(specification: str) -> PieceCounter:
    return PieceCounter(vocabulary_pieces(specification), word_rule(specification))


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens) of every document under greedy longest match.

    `vocabulary` is the content of a byte-level vocabulary file. Texts are
    lower-cased and split into words by the file's own pattern; white space has no
    tokens. A null or empty text has zero tokens.
    Repeated rows are counted each, a null doc_id is kept, and only `doc_id` and
    `text` are read.
    """
    specification = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = counter(specification.value).total
        for b in batches:
            n = pa.array([total(t.decode()) if t else 0 for t in texts(b)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), n], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")
