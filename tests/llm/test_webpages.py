"""Main texts of pages made up for the test, each with the text a reader would call the article."""

from __future__ import annotations

import pytest

from flowprofiler.llm.webpages import extract_text, main_text

PROSE = "The river rose in the night and the mill stood in the water until noon, so nobody ground any corn that day."
MENU = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in "Home News Sport Weather Travel Culture".split())
PAGES = {
    "plain article": (f"<nav><ul>{MENU}</ul></nav><article><h1>Flood</h1><p>{PROSE}</p><p>So.</p></article><footer>&copy; A paper</footer>", f"Flood {PROSE} So."),
    "scripts and styles": (f'<head><title>T</title><style>p{{x:0}}</style></head><body><script>var a = "<p>no</p>";</script><article>{PROSE}</article>', PROSE),
    "inside an article": (
        f'<article><header>By A. Writer</header><p>{PROSE}</p><div class="ad-box">Buy a boat now, they are cheap this week.</div><aside>See also</aside><p>End.</p>'
        f'<form><input><label>Your mail</label></form><section id="comments"><article><p>{PROSE} I saw it.</p></article></section></article>',
        f"{PROSE} End.",
    ),
    "references and white space": ("<article><p>Fish &amp;\n\t chips &#233; &lt;3 <b>b</b>old<br>new&nbsp;line</p> <p>  </p><p>x</p></article>", "Fish & chips é <3 bold new line x"),
    "left open": (f"<header><h1>Site</h1><article><p><b>{PROSE}<p>Two<ul><li>one<li class='share'>Share!<li>two</ul>", f"{PROSE} Two one two"),
    "no article element": (
        f"<body><div><div>{MENU}</div><div><h2>Flood</h2><p>{PROSE}</p><p>Later.</p><p>{PROSE}</p></div><div>{MENU}{MENU}</div></div>",
        f"Flood {PROSE} Later. {PROSE}",
    ),
    "notices": (f'<div role="alert">We bake cookies, please agree to them all.</div><div class="cookie-notice">{PROSE}</div><main>{PROSE}</main>', PROSE),
    "marks on the whole page": (f'<body class="no-sidebar menu"><div class="has-sidebar"><article class="post">{PROSE}</article></div>', PROSE),
    "short beside a long footer": (f"<article><p>Closed.</p></article><footer>{PROSE * 9}</footer>", "Closed."),
    "no markup": ("just text,  twice", "just text, twice"),
    "broken": (f"<article>a < b <p class={PROSE}", "a < b"),
    "empty": ("", ""),
    "null": (None, ""),
    "tags alone": ("<html><body><p></p></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_long_and_deep_pages():
    words = " ".join(["word"] * 300_000)
    assert main_text(f"<nav>{MENU}</nav><article><p>{words}</p><p>.</p></article>") == f"{words} ."
    assert main_text("<div>" * 20_000 + PROSE) == PROSE


def test_table_of_pages(spark):
    rows = [(i, f"u{i}", html, "mine", 3) for i, (html, _) in enumerate(PAGES.values())] + [(None, None, PROSE, None, None), (1, "u1", PROSE, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    expected = [*((i, f"u{i}", text, len(text)) for i, (_, text) in enumerate(PAGES.values())), (None, None, PROSE, len(PROSE)), (1, "u1", PROSE, len(PROSE))]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert extract_text(pages.limit(0)).count() == 0
