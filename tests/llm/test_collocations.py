"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pricewell.llm import collocations as module
from pricewell.llm.collocations import collocations


def brute(docs: list[tuple[str | None, str | None]], max_words: int, min_count: int, covered: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in docs:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                f.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    good = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    out = []
    for (lang, *words), a in good.items():
        cuts = [(10**6 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = any(100 * b >= covered * a and len(q) > len(words) + 1 and q[0] == lang
                     and any(list(q[i:i + len(words)]) == words for i in range(1, len(q) - len(words) + 1)) for q, b in good.items())
        if not inside:
            out.append((lang, -score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    rank, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return rows


@pytest.mark.parametrize("max_words,covered,top", [(2, 50, 1000), (3, 50, 1000), (4, 30, 9)])
def test_matches_count_of_all_phrases(spark, monkeypatch, max_words, covered, top):
    monkeypatch.setattr(module, "ROW", 50)
    monkeypatch.setattr(module, "COUNTED", 64)
    random.seed(max_words)
    # invented words; separators, odd spaces and signs stand among them
    words = ["new", "York", "city", "né", "ÉTÉ", "a", "a", "b", "b.", "c,d", " x", "x y", "\t", "e\x0bf", "g\x1fh"]
    docs: list[tuple[str | None, str | None]] = [
        (random.choice(["en", "fr", None]), " ".join(random.choices(words, [5, 5, 4, 2, 2] + [1] * 10, k=random.randint(0, 60))))
        for _ in range(80)]
    docs += [("en", None), ("en", ""), ("de", " . "), ("en", "to " * 500), docs[0], docs[0], ("fr", "New York city. " * 30)]
    table = spark.createDataFrame([(lang, text, 1, "n") for lang, text in docs], "lang string, text string, ids int, phrase string")
    found = [tuple(r) for r in collocations(table, max_words, 5, covered, top).orderBy("lang", "rank").collect()]
    assert found == brute(docs, max_words, 5, covered, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stored_rows_stay_short(spark):
    # Made-up text of 20,000 different words: thousands of stored rows are decoded at once, whatever a text's length.
    text = ". ".join(" ".join(f"w{i}x{j}" for j in range(10)) for i in range(2000))
    rows = module.occurrences(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert max(len(r.ids) for r in rows if r.ids is not None) <= 200
    assert max(len(r.words) for r in rows if r.words is not None) <= 200
    assert sum(len(r.words) for r in rows if r.words is not None) == 20_000
    assert sum(r.n_words or 0 for r in rows) == 20_000
