"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from pricewell.llm import repeated_passages
from pricewell.llm.repeated_passages import drop_repeated_passages


def brute(docs: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            if doc is not None:
                key = tuple(words[i:i + window])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in docs:
        words = (text or "").encode().split()
        gone = {i + k for i in range(len(words) - window + 1) for k in range(window)
                if doc is not None and first[tuple(words[i:i + window])] < doc}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), kept.decode()))
    return out


@pytest.mark.parametrize("crowded", [2, 10**6])
@pytest.mark.parametrize("window", [4, 20])
def test_matches_comparison_of_all_windows(spark, monkeypatch, crowded, window):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    random.seed(window)
    def word() -> str:
        return random.choice(["ta", "ro", "mi", "né", "su", "Ta"]) + str(random.randint(0, 9))
    passages = [" ".join(word() for _ in range(n)) for n in (window - 1, window, window + 1, 3 * window)]
    docs: list[tuple[int | None, str | None]] = [
        (i, "  ".join(random.choice([*passages, word(), word(), word()]) for _ in range(12))) for i in range(30, 0, -1)]
    docs += [(40, passages[3]), (41, passages[3]), (41, passages[3]), (50, None), (51, ""), (None, passages[3]),
             (60, "to " * 100), (61, "to " * 90), (62, passages[3] + " " + passages[3]),
             (70, passages[3] + " only here"), (70, "one word"), (70, " ".join(word() for _ in range(90))), (71, passages[2]),
             (80, "the same line again . " * 400), (81, "the same line again . " * 300)]
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, key int")
    found = [tuple(r) for r in drop_repeated_passages(table, window).collect()]
    assert sorted(found, key=repr) == sorted(brute(docs, window), key=repr)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
