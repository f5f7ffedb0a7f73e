"""The classifier on held-out rows, and its parts on small inputs."""

from __future__ import annotations

import random

import numpy as np

from pricewell.llm.quality_model import FEATURES, features, fit, fit_quality_model, keep_quality, quality_scores


def documents() -> list[tuple[int, str, int]]:
    # invented prose (label 1) and junk of four kinds (label 0)
    random.seed(8)
    words = [a + b for a in ("ta", "ro", "mi", "né", "su", "ka", "le") for b in ("", "ta", "ro", "né", "x", "li")]
    rows = []
    for i in range(600):
        text = random.choices(words, k=random.randint(5, 200))
        junk = [" ".join(text).upper() + "!!", " | ".join(text), "## ".join(text), " ".join(w for w in text[:9] for _ in range(9))]
        good = random.random() < 0.7
        rows.append((i, " ".join(text) + "." if good else random.choice(junk), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = documents()
    table = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(9000, None, ""), (9001, "", ""), (None, "x", "")],
                                  "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(table, labels)
    scores = {r.doc_id: r.score for r in quality_scores(table, model).collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.3) == y for i, _, y in rows if i % 5 == 0]
    assert sum(right) / len(right) > 0.95
    kept = keep_quality(table, model, 0.3)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}


def test_pairs_learn_what_single_features_cannot():
    random_ = np.random.default_rng(9)
    x = random_.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_no_or_one_kind_of_label(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert quality_scores(empty, fit_quality_model(empty, empty)).count() == 0
    only = fit(np.array([features(b"a b"), features(None)]), np.ones(2))
    assert len(features(None)) == len(FEATURES) and (only.score(np.zeros((1, len(FEATURES)))) > 0.5).all()


def test_words_are_measured_in_characters():
    assert features("слово дело".encode())[1] == features(b"slovo delo")[1]
