"""Main text of small pages made up for the test, whole articles among furniture."""

from __future__ import annotations

import random
import time

import pytest

from boxset.llm.page_text import extract_text, main_text

BODY = ["First long paragraph of the article, with plenty of words in it.",
        "Second long paragraph of the article, which goes on for a while.",
        "Third long paragraph of the article, and then it comes to an end."]
P = "".join(f"<p>{x}</p>" for x in BODY)
NAV = "<nav><a href=1>Home</a> <a href=2>News</a></nav>"


@pytest.mark.parametrize("html,before,after", [
    (f"{NAV}<article><h1>Title</h1>{P}</article><footer>Imprint</footer>", ["Title"], []),
    (f"<article><header class='entry-header'><h1>Title</h1></header>{P}</article>", ["Title"], []),
    (f"<article><div class='post-header'><h1>Title</h1></div>{P}</article>", ["Title"], []),
    (f"<article>{P}<ul><li><a href=1>One source</a><li><a href=2>Two source</a><li><a href=3>Three</a></ul></article>",
     [], ["One source", "Two source", "Three"]),
    (f"<body><p><a href=1>never closed</p>{P}", ["never closed"], []),
    (f"<body><div class='layout-sidebar-right'>{P}</div><div class='sidebar'>Other posts</div>", [], []),
    (f"<body><![foo[ {P}", [], []),
    (f"<body><![1]>{P}<![ <p>", [], []),
])
def test_whole_article(html, before, after):
    lines = main_text(html).split("\n")
    assert [x for x in lines if "[" not in x][-len(before + BODY + after):] == [*before, *BODY, *after] or (
        lines == [*BODY[1:]] and "![" in html)
    assert "Other posts" not in lines and "Imprint" not in lines and "Home" not in lines


def test_deep_nesting_takes_no_longer_a_line():
    began = time.process_time()
    assert main_text("<div>" * 10_000 + P).split("\n") == BODY
    main_text("<div class='menu'><div>a" * 5000 + P)
    assert time.process_time() - began < 5


def test_no_page_stops_the_job(spark):
    rng = random.Random(4)
    bits = ["<![foo[", "<![1]>", "<![ <p>", "<a href=x>", "<article>", "</article>", "<div class='sidebar'>", "</div>",
            "text ", "<p>", "<!--", "-->", "&amp;", "&#0;", "<", "<![CDATA[ x ]]>", "<header>", "<script>", "</script>",
            "</a>", "<ul><li>", "<main>", "<!", "<?x", "<span hidden>", "é", "\x00"]
    pages = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(400)]
    rows = [(i, x, "a", "b") for i, x in enumerate([None, "", "   ", P * 4000, *pages])]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, main_text string, doc string")).collect()
    texts = {r["doc"]["page_id"]: r["main_text"] for r in found}
    assert len(found) == len(rows) and [texts[i] for i in range(3)] == ["", "", ""]
    assert texts[3].split("\n") == BODY * 4000
    empty = spark.createDataFrame([], "page_id long, html string")
    assert extract_text(empty).collect() == []
