"""Main text of pages in several layouts."""

from __future__ import annotations

import time

import pytest

from pricewell.llm import html_text
from pricewell.llm.html_text import extract_main_text, main_text

PROSE = "This paragraph holds the story itself and is long enough to stand out from menus. " * 2
PAGES = {
    "plain article": (f"<nav><ul><li><a>Home</a></li></ul></nav><div class='ad'>Buy</div><article><h1>Title</h1><p>{PROSE}</p>"
                      f"<p><b>Bold<br><p>End.</p></article><footer>&copy; site</footer>", f"Title {PROSE.strip()} Bold End."),
    "comments and advert inside": (
        f"<body><header>Site</header><main><p>{PROSE}</p><div class='ad-box'><div>Buy</div> now</div><p>Short.</p>"
        f"<section id=comments><h2>Comments</h2><p>{PROSE}</p></section></main><aside>More</aside>", f"{PROSE.strip()} Short."),
    "no article element": (f"<div class='menu'><a>A</a><a>B</a></div><div><h1>T</h1><p>{PROSE}</p><p>{PROSE}</p></div>"
                           f"<form>Name <input></form><div class=footer>Imprint</div>", f"T {PROSE.strip()} {PROSE.strip()}"),
    "scripts and references": ("<script>var a='<p>no</p>';</script><article><p class=\"a>b\">1 &lt; 2 &amp;amp; caf&eacute; x<i>y</i>z"
                               "\n\t w</p><style>p{}</style><!-- <p>no</p> --></article>", "1 < 2 &amp; café xyz w"),
    "unclosed menu": (f"<nav><ul><li>Home<article><p>{PROSE}</p>", PROSE.strip()),
    "unclosed advert": (f"<article><p>{PROSE}</p><p class=ad>Buy<p>Last.</p></article>", f"{PROSE.strip()} Last."),
    "story beside a teaser article": (f"<article><h3>Next</h3><p>A teaser.</p></article><div><h1>T</h1><p>{PROSE}</p><p>{PROSE}</p></div>"
                                      "<article><p>I agree.</p></article>", f"T {PROSE.strip()} {PROSE.strip()}"),
    "story in main around a teaser": (f"<main><h1>T</h1><p>{PROSE}</p><article>A teaser.</article><p>End.</p></main>", f"T {PROSE.strip()} End."),
    "title outside the article": (f"<div>Site</div><main><h1>T</h1><article><p>{PROSE}</p></article><article>More.</article></main>",
                                  f"T {PROSE.strip()} More."),
    "wrapper that has a sidebar": (f"<div class='content has-sidebar'><h1>T</h1><p>{PROSE}</p><div class=sidebar>More</div></div>",
                                   f"T {PROSE.strip()}"),
    "sections with telling ids": (f"<article><p>{PROSE}</p><section id=side-effects>None.</section><section id='related-work'>Some."
                                  "</section></article>", f"{PROSE.strip()} None. Some."),
    "story in a wrapper named sidebar": (f"<div class=sidebar><p>{PROSE}</p><p>{PROSE}</p><div class=comments>Nice</div></div><p>Imprint</p>",
                                         f"{PROSE.strip()} {PROSE.strip()}"),
    "long comments": (f"<div><p>{PROSE}</p></div><div id=comments>" + f"<p>{PROSE}</p>" * 9 + "</div>", PROSE.strip()),
    "long list of links": ("<div class=related>" + f"<a href=x>{PROSE}</a><br>" * 9 + "</div><p>Hi.</p>", "Hi."),
    "advert with an ending of its own": (f"<article><p>{PROSE}</p><div class='promo-x1'>Buy shoes</div><p>End.</p></article>", f"{PROSE.strip()} End."),
    "story begun outside its article": (f"<div>Hello</div><nav>A</nav><div><p>{PROSE}</p></div><article><p>{PROSE}</p><p>End.</p></article>"
                                        "<aside>B</aside><div>Bye</div>", f"{PROSE.strip()} {PROSE.strip()} End."),
    "quotes without an end": (f"<article><p title=it's>{PROSE}</p><p>Don't.</p></article>", f"{PROSE.strip()} Don't."),
    "short article": ("<article><p>Hi.</p></article>", "Hi."),
    "no markup": ("just text", "just text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_window_sums_set_the_borders_beside_an_article(monkeypatch):
    html, expected = PAGES["story begun outside its article"]
    monkeypatch.setattr(html_text, "window_sums", lambda lengths: [1000] * len(lengths))  # as if every line were amid text
    assert main_text(html) == f"Hello {expected} Bye"


@pytest.mark.parametrize("start", ["<a ", "<a b='", '<a b="', "<!", "<script "])
def test_tags_that_never_close_take_linear_time(start):
    began = time.perf_counter()
    main_text(f"<p>{PROSE}</p>" + start * 100_000)
    assert time.perf_counter() - began < 5


def test_table_with_odd_rows(spark):
    rows = [(1, "u", None, 0), (2, None, "", 0), (None, "u", "<nav>x</nav>", 0), (3, "u", "<p>" + "long " * 200_000, 0), (1, "u", None, 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((r.page_id or 0, len(r.text)) for r in extract_main_text(table).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 999_999)]
    assert extract_main_text(table.limit(0)).count() == 0
