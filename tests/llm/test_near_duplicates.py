"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricewell.llm.near_duplicates import (fingerprints, near_duplicate_groups, near_links, one_of_each_group,
                                           partition_plan, simhash)

SCHEMA = "doc_id long, text string, fingerprint string"


def brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64 if value >> 63 else 0)


def brute_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def sample_texts() -> list[str | None]:
    # invented words, with copies that differ in a few places
    random.seed(3)
    base = [" ".join(random.choices(["ta", "Ro", "mi", "né", "su"], k=n)) for n in (1, 2, 3, 40, 400, 400)]
    near = [base[4] + " end", base[4].replace("ta", "to", 1), base[4].upper(), base[5] + " x y", base[4]]
    return [*base, *near, None, "", " \t\n", "a b", "A  B"]


def test_simhash_matches_definition():
    for text in sample_texts():
        assert simhash(None if text is None else text.encode(), 3) == brute_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(sample_texts())]
    found = {r.doc_id: r for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute_groups({i: brute_fingerprint(t) for i, t, _ in rows}, 2)
    assert {i: r.component_id for i, r in found.items()} == expected


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("crowded", [3, 1000])
def test_links_connect_all_close_fingerprints(spark, max_bits, crowded):
    random.seed(max_bits)
    centres = [random.getrandbits(63) for _ in range(40)]
    prints = sorted({c ^ sum(1 << b for b in random.sample(range(63), random.randint(0, 3)))
                     for c in centres for _ in range(6)})
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    group = {i: i for i in range(len(prints))}
    links = [(r.a, r.b) for r in near_links(table, max_bits, crowded).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in links)
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == brute_groups(dict(enumerate(prints)), max_bits)


def test_plan_covers_the_distance():
    both = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for n in (100, 10**10):
        plan = partition_plan(n, both * n, 2)
        assert plan and all(t >= 0 for _, t in plan)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "u"), (2, "a b c d", "v"), (2, "a b c d", "v"), (9, "other words here", "w"), (None, "a b c d", "x")]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in kept) == [(0, "x"), (2, "v"), (9, "w")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == one_of_each_group(empty).count() == fingerprints(empty).count() == 0
