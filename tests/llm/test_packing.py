"""Packing: every token once, little padding, and the subset-sum choice against all subsets."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from pricewell.llm.packing import closest_fill, pack_documents
from pricewell.llm.queries import TOKENIZER, tokenizer_file
from pricewell.llm.tokens import Encoder


def test_closest_fill_matches_all_subsets():
    random.seed(1)
    for _ in range(200):
        lengths = [random.randint(1, 30) for _ in range(random.randint(0, 8))]
        capacity = random.randint(0, 60)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= capacity)
        chosen = closest_fill(Counter(lengths), capacity)
        assert sum(chosen) == best and not Counter(chosen) - Counter(lengths)


def test_encoder_matches_whole_text():
    texts = ["Don't stop, now!!! it's 12:30.", "Éa né... (x)", "<|endoftext|>, a<|endoftext|>. <|ENDOFTEXT|> THE Cat, CAT!", "a b c\x1cd", "",
             "é. ́x ΑΣ. ΑΣ", "snow☃, ☃.", "1.5 2,5. #tag$$ a|b|", "BELEDİYESİ, Sİ."]
    random.seed(7)
    texts += ["".join(random.choices("İIiSsß.,;! aÀ̇é1'", k=12)) for _ in range(3000)]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoder = Encoder(tokenizer_file())
    assert encoder.by_word
    for t in texts:
        assert np.frombuffer(encoder.encode(t.encode()), "<u4").tolist() == whole.encode(t, add_special_tokens=False).ids, t
    with_spaces = tokenizer_file(name="byte_bpe_50k.json")
    ids = Tokenizer.from_str(with_spaces).encode(texts[0], add_special_tokens=False).ids
    assert np.frombuffer(Encoder(with_spaces).encode(texts[0].encode()), "<u4").tolist() == ids


def test_every_token_once_and_no_padding(spark):
    random.seed(2)
    docs = [(i, " ".join(random.choices(["cat", "dogs", "unheardof", "é"], k=random.choice([0, 3, 50, 900]))), "clash")
            for i in range(300)] + [(900, None, ""), (901, "", ""), (902, "cat " * 5000, ""), (902, "cat " * 5000, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, length string").repartition(3)
    rows = pack_documents(table, tokenizer_file(), 256).collect()
    encode = Encoder(tokenizer_file()).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text, _ in docs:
        expected = encode((text or "").encode()) + b"\1\0\0\0"
        copies = sum(d == doc for d, *_ in docs)
        assert sum(r.length for r in pieces[doc]) * 4 == copies * len(expected)
        assert all(r.ids == expected[4 * r.start:4 * (r.start + r.length)] and r.doc_tokens * 4 == len(expected)
                   for r in pieces[doc])
        assert Counter(i for r in pieces[doc] for i in range(r.start, r.start + r.length)) == Counter(
            {i: copies for i in range(len(expected) // 4)})
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        total = sum(n for _, n in places)
        assert total <= 256 and total & (total - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0
