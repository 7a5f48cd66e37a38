"""Articles come out whole, without what stands around them."""

from __future__ import annotations

import pytest

from stormkeep.llm import extraction

LONG = "This sentence belongs to the article and is long enough to carry some weight. " * 3
ARTICLE = f"<h1>A &amp; B</h1><p>{LONG}<p>Short.</p><ul><li>one<li>two  <b>three</b></ul>"
WANTED = "\n".join(["A & B", LONG.strip(), "Short.", "one", "two three"])
AROUND = ["<nav><a href=/>Home</a></nav>", "<div class='cookie-notice'>We use cookies.</div>", "<script>var t='</p>';</script>",
          "<!-- hidden -->", "<aside>Also read</aside>", "<form><label>Name</label><input></form>", "<style>p{}</style>"]
AFTER = ["<section id=comments><p>I like this very much, and say so at length, again and again and again.</p></section>",
         "<footer>&copy; someone</footer>", "<div class=ad>Buy now!</div>"]


@pytest.mark.parametrize("page", [
    "<html><body>" + "".join(AROUND) + f"<article>{ARTICLE}</article>" + "".join(AFTER) + "</body></html>",
    "<body>" + "".join(AROUND) + f"<div><div class=post>{ARTICLE}</div></div>" + "".join(AFTER),
    f"<article>{ARTICLE}{''.join(AROUND + AFTER)}</article>",
    ARTICLE,
    f"<body><div class='container has-sidebar'><article>{ARTICLE}</article>{''.join(AROUND + AFTER)}</div>",
    f"<body><form action=/><div class=menu-open>{''.join(AROUND)}<div>{ARTICLE}</div></div>{''.join(AFTER)}</form>",
    f"<body><main><article>{ARTICLE}</article><aside class=related><article>Another one.</article></aside></main>",
    f"<body><article>{ARTICLE}</article><div>Copyright</div><p>Imprint</p>",
    f"<body><article>{ARTICLE}</article>" + "<section id=comments><article><p>I say so at length.</p></article></section>" * 90,
])
def test_article(page):
    assert extraction.main_text(page) == WANTED


def test_parts_of_an_article_stay_whatever_they_are_called():
    parts = ["<h2 id=related-work>Related work</h2>", "<h2 id=search>Search</h2>", "<p class=social-history>They met often.</p>",
             "<div class=search-trees>Trees are searched.</div>", "<p>Let <math><mi>x</mi></math> be <label>small</label>.</p>"]
    wanted = ["Related work", "Search", "They met often.", "Trees are searched.", "Let x be small."]
    for frame in ("<article>{}</article>", "<main><article class=post>{}</article></main>"):
        page = "<body>" + "".join(AROUND) + frame.format(ARTICLE + "".join(parts) + "<div class='ad-box'>Buy</div>") + "".join(AFTER)
        assert extraction.main_text(page) == "\n".join([WANTED, *wanted])


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<html></html>", ""), ("just words", "just words"), ("<p>a\n b<br>c", "a b c"), ("</div></p>x<", "x<"),
    ("<b>" * 3000 + "deep", "deep"), ("<p>&#233;&nbsp;&lt;p&gt;", "é <p>"),
])
def test_odd_pages(page, text):
    assert extraction.main_text(page) == text


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é a", "x"), (None, None, None, "y"), (1, "u", "<p>é a", "x")],
                                  "page_id long, url string, html string, text string")
    rows = extraction.extract(pages).collect()
    assert sorted((str(r.page_id), r.text, r.n_chars) for r in rows) == [("1", "é a", 3), ("1", "é a", 3), ("None", "", 0)]
    assert extraction.extract(pages.limit(0)).count() == 0
