"""Text measures against plain Python, and verdicts of the cascade."""

from __future__ import annotations

import random
import re

from pricewell.llm.quality_rules import RULES, SAMPLE_BYTES, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def sample() -> list[str | None]:
    # invented prose and junk of several kinds
    random.seed(6)
    words = [a + b for a in ("Ta", "ro", "mi", "né", "su", "ka", "le") for b in ("", "ta", "ro", "né", "x", "li")]
    prose = [" ".join(random.choices(words, k=n)) for n in (3, 49, 50, 200, 800)]
    return [*prose, None, "", " \n\t", "a", "a b a b a b", "to " * 60, "\n".join(["one line here"] * 30 + prose[3:4]),
            prose[3].upper() + "!", " | ".join(words * 3), "## ".join(words * 3), "x\x0by\x0cz\r\n \nq\n" + prose[3], "\x1f é ü " * 3]


def test_measures_and_verdicts(spark):
    texts = sample()
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = quality_verdicts(table).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        expected = measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    kept = {r.doc_id for r in rows if r.kept}
    assert kept == {2, 3, 4, 15}
    one_by_one = set.intersection(*({r.doc_id for r in quality_verdicts(table, {n: c}).where("kept").collect()}
                                    for n, c in RULES.items()))
    assert kept == one_by_one


def test_texts_too_long_for_the_sample_get_a_verdict(spark):
    text = sample()[3]
    table = spark.createDataFrame([(1, text + " " + "x" * SAMPLE_BYTES), (2, text + "\n" + "é" * SAMPLE_BYTES)], "doc_id long, text string")
    rows = quality_verdicts(table).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars) for r in rows] == [measures(t.text)[:2] for t in table.collect()]


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_combining_marks_count_as_letters(spark):
    text = "हिन्दी में लिखी हुई"
    table = spark.createDataFrame([(text * 9, len(text.replace(" ", "")) * 9)], "text string, word_chars int")
    assert not table.selectExpr(RULES["few_letters"]).first()[0]
