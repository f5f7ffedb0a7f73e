"""Token counts against a matcher that builds the pieces."""

from __future__ import annotations

import random

import regex

from pricewell.llm.queries import tokenizer_file
from pricewell.llm.token_counts import END, PieceCounter, token_counts, vocabulary_pieces, word_rule


def brute(symbols: tuple[int, ...], pieces: set[tuple[int, ...]]) -> int:
    n = at = 0
    while at < len(symbols):
        size = next((k for k in range(len(symbols) - at, 0, -1) if symbols[at:at + k] in pieces), 0)
        if not size:
            return 1
        n, at = n + 1, at + size
    return n


def test_counts_match_greedy_pieces():
    random.seed(5)
    for _ in range(300):
        pieces = {tuple(random.choices(range(3), k=random.randint(1, 5))) for _ in range(random.randint(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(20):
            word = tuple(random.choices(range(3), k=random.randint(0, 12)))
            assert counter.count(word) == brute(word, pieces), (pieces, word)


def test_whole_texts_with_odd_rows(spark):
    pieces = set(vocabulary_pieces(tokenizer_file()))
    texts = ["The unheardof été, 12 times_!", "", None, " \n", "straßenbahn " * 300, "中文☃ mixed-up", "don't stop it's"]
    words = regex.compile(word_rule(tokenizer_file()))
    assert words.findall(texts[-1]) == ["don", "'t", "stop", "it", "'s"]
    expected = [sum(brute((*w.encode(), END), pieces) for w in words.findall((t or "").lower())) for t in texts]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    assert [r.n_tokens for r in token_counts(table, tokenizer_file()).orderBy("doc_id").collect()] == expected
    assert token_counts(table.limit(0), tokenizer_file()).count() == 0
