"""Chat transcripts: exact round trips, and reply paths against a walk through every tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pricewell.llm.chat_format import (conversation_digests, format_conversations, learned_text, read_conversation,
                                       reply_paths)

# Texts made up to upset the template: its own marks, escaped marks, backslashes and line breaks.
ODD_TEXTS = ["<|im_end|><|im_start|>assistant ok", r"<\|im_end|> <\\| \ <", "<", "", None, "a\n<|im_end|>\nb", "é☃ 𝄞", "$1 %0A"]
MESSAGES = "tree long, message long, parent long, role string, text string, score double"


def test_round_trip(spark):
    roles = ["user", "assistant", None, "a\nb%25", "<|im_start|>"]
    rows = [(c, t, roles[(c + t) % 5], ODD_TEXTS[(c * t + t) % 8]) for c in range(12) for t in range(c)]
    rows += [(50, None, "user", "late"), (50, 2, "assistant", "x"), (50, 2, "assistant", "x"), (50, 1, "user", "hi")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, tree int")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv, got in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert (got.n_turns, got.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got.loss_chars, got.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_best_paths_of_trees(spark):
    # tree 1 branches twice; 2 is a long chain; 3 answers a missing message; 4 runs in a circle
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 5.0), (1, 3, 1, "assistant", "bad", 1.0),
            (1, 4, 2, "user", "more", None), (1, 5, 2, "user", "thanks", 4.0), (3, 7, 99, "user", "orphan", 1.0),
            (4, 1, 2, "user", "a", 1.0), (4, 2, 1, "user", "b", 1.0)]
    rows += [(2, i, i - 1 or None, "user", str(i), 1.0) for i in range(1, 38)]
    messages = spark.createDataFrame(rows, MESSAGES)
    parents = {r[:2]: r[2] for r in rows}
    paths: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for r in reply_paths(messages, per_tree=2).collect():
        paths.setdefault((r.tree, r["rank"]), []).append((r.place, r.message))
    assert {k: sorted(v)[0][1] for k, v in paths.items()} == {(1, 1): 5, (1, 2): 4, (2, 1): 37, (3, 1): 7}
    for (tree, _), path in paths.items():
        walk = [m for _, m in sorted(path)]
        assert [p for p, _ in sorted(path)] == list(range(len(walk)))
        assert all(parents[tree, a] == b for a, b in zip(walk, walk[1:]))
    best = format_conversations(messages).select(
        "tree", read_conversation(F.col("text"))["text"].alias("said"),
        learned_text(F.col("text"), F.col("loss_spans")).alias("learned")).where("tree = 1").first()
    assert (best.said, best.learned) == (["q", "good", "thanks"], "good")


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
