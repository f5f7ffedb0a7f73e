"""Packing of tokenized documents into training sequences of fixed length, nearly without padding.

Long documents first fill whole sequences of their own. The rests are packed by
minimum bin slack: for each sequence, a subset-sum dynamic programme over a
bitset finds the rests that come closest to its capacity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.tokens import encoder
from pricewell.llm.words import texts

POOL = 2000
"""Rests that a task collects before it packs them."""

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
Piece = tuple[int | None, int, bytes, int]


def closest_fill(lengths: Counter[int], capacity: int) -> list[int]:
    """The multiset of available lengths whose sum comes closest to the capacity without exceeding it.

    Bit s of `reach` says that sum s can be made. Each step adds one item and
    keeps the sums it made possible, from which the choice is traced back.
    """
    reach, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted((n for n in lengths if n <= capacity), reverse=True):
        for _ in range(min(lengths[length], capacity // length)):
            fresh = (reach << length) & within & ~reach
            if not fresh:
                break
            steps.append((length, fresh))
            reach |= fresh
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, fresh in reversed(steps):
        if fresh >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Packs the pieces of one task. Sequences are lists of pieces; every piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.rests: dict[int, list[Piece]] = {}
        self.lengths: Counter[int] = Counter()
        self.tokens = 0

    def add(self, doc: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Take one document; its full sequences come back at once."""
        total, full = len(ids) // 4, len(ids) // 4 // self.capacity * self.capacity
        for at in range(0, full, self.capacity):
            yield [(doc, at, ids[4 * at:4 * (at + self.capacity)], total)]
        if total > full:
            self._put((doc, full, ids[4 * full:], total))

    def _put(self, piece: Piece) -> None:
        n = len(piece[2]) // 4
        self.rests.setdefault(n, []).append(piece)
        self.lengths[n] += 1
        self.tokens += n

    def _take(self, n: int) -> Piece:
        self.lengths[n] -= 1
        if not self.lengths[n]:
            del self.lengths[n]
        self.tokens -= n
        return self.rests[n].pop()

    def full_sequences(self) -> Iterator[list[Piece]]:
        """Sequences without padding for as long as the rests can fill one: the longest rest and its closest fill."""
        while self.tokens >= self.capacity:
            yield self._sequence(self.capacity)

    def last_sequences(self) -> Iterator[list[Piece]]:
        """What is left, in sequences whose lengths are powers of two, so they need no padding either."""
        yield from self.full_sequences()
        while self.tokens:
            yield self._sequence(1 << (self.tokens.bit_length() - 1))

    def _sequence(self, capacity: int) -> list[Piece]:
        longest = max((n for n in self.lengths if n <= capacity), default=0)
        pieces = [self._take(longest)] if longest else []
        room = capacity - longest
        for n in closest_fill(self.lengths, room):
            pieces.append(self._take(n))
            room -= n
        while room:  # no subset fits exactly: cut the longest rest
            doc, start, ids, total = self._take(max(self.lengths))
            cut = min(room, len(ids) // 4)
            pieces.append((doc, start, ids[:4 * cut], total))
            if len(ids) > 4 * cut:
                self._put((doc, start + cut, ids[4 * cut:], total))
            room -= cut
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int | None = 1) -> DataFrame:
    """Pieces of documents in sequences of at most `capacity` tokens.

    A row is one piece: doc_id, start (its document's tokens before it), length,
    ids (little-endian unsigned 32-bit token ids), doc_tokens, sequence_id, and
    offset in that sequence. `tokenizer` is the content of a tokenizer file; each
    text is encoded without special tokens and closed by the id `end` (none if
    null). All sequences are full but the last few of a task, which have powers of
    two as lengths, so no sequence needs padding.

    Every task packs its own documents as they come, so nothing is shuffled and
    memory holds a fixed number of rests. Every token lies in exactly one piece.
    A null text is empty, and an empty text has the id `end` alone. Repeated rows
    are packed each; a null doc_id is kept. Only `doc_id` and `text` are read.
    """
    specification = docs.sparkSession.sparkContext.broadcast(tokenizer)
    closing = b"" if end is None else np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(specification.value).encode
        packer, waiting = Packer(capacity), 0
        sequence = TaskContext.get().partitionId() << 36

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for at in range(0, len(sequences), POOL):
                out = []
                for pieces in sequences[at:at + POOL]:
                    offset = 0
                    for doc, start, ids, total in pieces:
                        out.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                        offset += len(ids) // 4
                    sequence += 1
                kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 [c.split()[0] for c in SCHEMA.split(", ")])

        ready: list[list[Piece]] = []
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), texts(b)):
                ready += packer.add(doc, encode(text or b"") + closing)
                waiting += 1
                if waiting == POOL or len(ready) >= POOL:
                    yield from rows(ready + list(packer.full_sequences()))
                    ready, waiting = [], 0
        yield from rows(ready + list(packer.last_sequences()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
