"""Main text of pages in common layouts, and of a site that only repetition tells apart; all pages are made up."""

from __future__ import annotations

import random

import pytest

from salesmart.llm import page_text
from salesmart.llm.page_text import with_page_text

LAYOUTS = {
    "an article in a form": ("<form action=x><div><nav>menu</nav><article><p>text</p></article></div></form>", "text"),
    "a page in a form": ("<form action=x><div class=top>top</div><div><p>a long text of its own</p><p>and more of it</p></div></form>",
                         "top a long text of its own and more of it"),
    "sections named after their subject": ("""<article><h1 class="page-header">Title</h1><p>text <span class="share">two</span></p>
        <section class="related-work"><p>three</p></section></article>""", "Title text two three"),
    "an article with a header": ("<header>site</header><article><header><h1>Title</h1></header><p>text</p></article>", "Title text"),
    "replies as articles": ("<article><p>text</p></article><section id=comments><article>reply</article></section>", "text"),
    "teasers as articles": ('<main><p>text</p></main><div class="related"><article class="teaser">other</article></div>', "text"),
    "adverts in an article": ("<article><p>text</p><div class='ad-slot'>buy</div><aside>see</aside><div class=share-buttons>s</div></article>", "text"),
    "a wrapper named after a sidebar": ("<div class='has-sidebar'><div class=sidebar>a</div><div><p>all of the text is here</p></div></div>",
                                        "all of the text is here"),
    "no elements": ("plain &lt;text&gt; only", "plain <text> only"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_common_layouts(name):
    html, text = LAYOUTS[name]
    assert page_text.page_text(f"<html><head><title>T</title></head><body>{html}</body></html>") == text


def made_up_site(pick: random.Random, n: int) -> tuple[str, str]:
    """A page whose tags and names say nothing; menus, notices and footers have other words on each page."""
    def words(k: int) -> str:
        return " ".join(f"w{pick.randrange(5000)}" for _ in range(k))

    title, paragraphs = words(5), [words(pick.randrange(20, 60)) for _ in range(pick.randrange(3, 9))]
    links = "".join(f"<li><a href=x>{words(1)}</a></li>" for _ in range(6))
    html = (f"<div class=k1><ul>{links}</ul></div><div class=k2>{words(6)}</div><div class=k3><h1>{title}</h1>"
            f"<div class=k4>{''.join(f'<p>{p}</p>' for p in paragraphs)}<div>Follow us</div></div></div><div class=k5>© {words(8)}</div>")
    return f"<body>{html}</body>", " ".join([title, *paragraphs])


def test_templates_are_found_without_any_names(spark, monkeypatch):
    pick = random.Random(1)
    made = [made_up_site(pick, n) for n in range(60)]
    rows = [(n, "https://shop.example/x", html) for n, (html, _) in enumerate(made)] + [(99, "https://other.example/", made[0][0])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in with_page_text(pages).collect()}
    assert {n: text for n, (_, text) in enumerate(made)} == {n: t for n, t in found.items() if n != 99}
    assert "©" in found[99]  # a single page shows no template


def test_deep_and_broken_pages():
    assert page_text.page_text("<div>" * 50_000 + "deep") == "deep"
    assert page_text.page_text("</p></div><b>a</i> b<p>c<p hidden>d</p>") == "a b c"
    assert page_text.page_text("<article><script>x</article>") == ""


def test_no_pages_no_texts(spark):
    assert with_page_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
