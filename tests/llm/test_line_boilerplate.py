"""Boilerplate lines by host, against plain counting."""

from __future__ import annotations

import random
from collections import Counter

from pricewell.llm.line_boilerplate import drop_boilerplate_lines


def test_matches_plain_counts(spark):
    random.seed(7)
    rows = []
    for i in range(400):
        host = random.choice(["a", "a", "b", None])
        lines = [f"own line {i} {k} with several words of its own" for k in range(4)]
        lines += random.sample(["menu", "All rights reserved.", "rare", "", " "], k=random.randint(0, 3))
        if random.random() < 0.05:
            lines.append("seldom seen")
        random.shuffle(lines)
        rows.append((i, "\n".join(lines), host, 0))
    copies = "\n".join(f"line {k} of an article that was copied very often" for k in range(5))
    rows += [(1000 + i, copies, "a", 0) for i in range(60)]
    rows += [(2000, None, "a", 0), (2001, "", "b", 0), (2002, "menu\nmenu\nAnd a longer line.", "single", 0)]
    expected = {}
    distinct = {(host, text or "") for _, text, host, _ in rows}
    pages = Counter(host for host, _ in distinct)
    counts = Counter((host, x) for host, text in distinct for x in set(text.split("\n")) if x.strip())
    for doc, text, host, _ in rows:
        kept = [x for x in (text or "").split("\n")
                if not (counts[host, x] >= 3 and counts[host, x] > 0.1 * pages[host])]
        expected[doc] = (None, 0) if text is None else ("\n".join(kept), len(text.split("\n")) - len(kept))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    result = drop_boilerplate_lines(table, ratio=0.1)
    assert result.columns == [*table.columns, "_lines_dropped"]
    assert {r.doc_id: (r.text, r._lines_dropped) for r in result.collect()} == expected
    assert expected[1000][1] == 0 and any(n for _, n in expected.values())
    assert drop_boilerplate_lines(table.limit(0)).count() == 0


def test_short_pages_lose_their_boilerplate_and_copies_keep_their_text(spark):
    menu = "Home | News | Contact | All rights reserved"
    rows = [(i, f"{menu}\nStory {i}", "a") for i in range(20)] + [(100 + i, "One story\nwith many copies", "a") for i in range(50)]
    result = drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in result.collect()} == {
        i: f"Story {i}" if i < 100 else text for i, text, _ in rows}


def test_small_hosts_lose_their_menu(spark):
    rows = [(i, f"Menu\nStory {i}\n" + ("Shared by two" if i < 2 else f"Own {i}"), "small") for i in range(9)]
    result = drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in result.collect()} == {i: text.removeprefix("Menu\n") for i, text, _ in rows}


def test_columns_named_like_its_own(spark):
    rows = [(i, "menu\nown " + str(i), "h", 1, 2, 3) for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _common int, _kept int, _lines_dropped int")
    out = drop_boilerplate_lines(table)
    assert out.columns == table.columns
    assert {(r.text, r._common, r._kept, r._lines_dropped) for r in out.collect()} == {(f"own {i}", 1, 2, 1) for i in range(9)}
