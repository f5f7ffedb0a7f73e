"""Benchmark containment against exact shingle sets."""

from __future__ import annotations

import random
import re

from pricewell.llm import benchmark_leaks as module
from pricewell.llm.benchmark_leaks import benchmark_leaks, without_leaks


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_matches_exact_containment(spark, monkeypatch):
    random.seed(4)
    vocabulary = [a + b for a in ("ta", "ro", "mi", "né") for b in "aeiou"]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([3, 5, 6, 12, 40, 90])))) for i in range(40)]
    items += [(90, None), (91, ""), (None, items[0][1]), (92, items[5][1])]
    docs = []
    for i in range(150):
        words = random.choices(vocabulary, k=random.randint(0, 300))
        passage = (random.choice(items)[1] or "").split()
        for _ in range(random.randint(0, 3)):  # a few altered words make partial copies
            if passage:
                passage[random.randrange(len(passage))] = "other"
        at = random.randint(0, len(words))
        docs.append((i, " ".join(words[:at] + passage + words[at:]).replace("ta", "TA,") + ".", "clash"))
    docs += [(900, None, ""), (901, "", ""), (901, "", "")]
    expected = {}
    for doc, text, _ in docs:
        for item, passage in items:
            own = shingles(passage)
            if item is not None and own and len(own & shingles(text)) >= 0.8 * len(own) - 1e-9:
                expected[doc, item] = len(own & shingles(text)) / len(own)
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (module.BLOCK_SHINGLES, 300):
        monkeypatch.setattr(module, "BLOCK_SHINGLES", block)
        found = {(r.doc_id, r.item_id): r.containment for r in benchmark_leaks(table, benchmark).collect()}
        assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-9 for k in found)
        clean = sorted(r.doc_id for r in without_leaks(table, benchmark).collect())
        assert clean == sorted(d for d, *_ in docs if d not in {k[0] for k in expected})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert benchmark_leaks(docs.limit(0), items).count() == benchmark_leaks(docs, items.limit(0)).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == 1
