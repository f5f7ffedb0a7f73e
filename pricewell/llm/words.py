"""Words of a text as byte spans, and fast hashes of runs of bytes.

Texts are handled as UTF-8 bytes: splitting at ASCII white space never cuts a
character, and numpy can hash all word runs of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Spans = tuple[bytes, np.ndarray, np.ndarray]


def spans(words: list[bytes]) -> Spans:
    """The words joined by single spaces, with each word's start and end offset."""
    joined = b" ".join(words)
    if not words:
        return joined, np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """A string column's values as UTF-8 bytes, one at a time."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    return (v.as_py() for v in values)


class SpanHasher:
    """64-bit hashes of byte ranges, each in constant time after one pass over the text.

    A range's hash is a polynomial in an odd base modulo 2^64 over random byte
    values, moved to a common origin, then mixed. Equal ranges hash equally
    wherever they lie.
    """

    def __init__(self, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.values = random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(random.integers(2**62, 2**63)) | 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if length >= len(self.powers):
            size = max(2 * len(self.powers), length + 1)
            steps = np.full((2, size), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = self.base % 2**64, pow(self.base, -1, 2**64)
            self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)

    def __call__(self, joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        data = np.frombuffer(joined, np.uint8)
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        h = (sums[ends] - sums[starts]) * self.inverses[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))
