"""Main text of small made-up pages."""

import pytest

from pennyflow.llm.html_text import LABELLED, decide, extract_text, grow, main_text

PAGE = """<!doctype html><html><head><title>Site</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this long notice as wordy as any paragraph could possibly be today.</div>
<article><header><h2>Fish &amp; chips</h2></header><p>First   paragraph&nbsp;with <b>bold</b><br>and a <a href="x">link</a>.
<p>No.<div class="ad">Buy now</div><ul><li>One</li><li>Two</li></ul><div id="comments"><p>Nice article, I read it twice!</p></div></article>
<aside>Related things</aside><form>Name <input> <button>Send</button></form><footer>&copy; 2024 a long closing line of text</footer>"""
TEXT = "Fish & chips\n\nFirst paragraph with bold and a link.\n\nNo.\n\nOne\n\nTwo"


def test_tree_fits_its_table():
    assert (decide(grow(LABELLED), LABELLED[:, :-1]) == LABELLED[:, -1]).mean() > 0.95


def test_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>Only</a></nav>"), (5, "u", "<article>" + "word " * 50000),
            (1, "u", PAGE), (None, "u", "<p>a < b <![bad <!-- open")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[1] == TEXT and texts[2] == texts[3] == texts[4] == ""
    assert texts[5] == " ".join(["word"] * 50000)
    assert extract_text(pages.limit(0)).count() == 0


NAV = "<nav><a href='/'>Home</a></nav>"
TITLE, REST = "<h1>Big title</h1>", "<p>" + "word " * 30 + "</p><h2>Short one</h2><ul><li>One</li><li>Two</li></ul><p>" + "more " * 20 + "</p><p>The end.</p>"
BESIDE = "<div class='sidebar'><h3>Popular</h3><p>Another story</p></div><div id='comments'><article>Nice!</article></div>"
WHOLE = "\n\n".join(["Big title", " ".join(["word"] * 30), "Short one", "One", "Two", " ".join(["more"] * 20), "The end."])


def test_short_blocks_stay_without_an_article_element():
    assert main_text(f"{NAV}<div>{TITLE}{REST}</div>{BESIDE}", grow(LABELLED)) == WHOLE

    menu = "<div><a href='/'>Home</a></div><div><a href='/a'>About us</a></div>"
    assert main_text(f"{menu}<div>{TITLE}<div>By Ann</div>{REST}</div>{menu}", grow(LABELLED)) == WHOLE.replace("title", "title\n\nBy Ann")


def test_long_text_between_links_stays():
    for words in (12, 40, 120):
        text = " ".join(["word"] * words)
        assert main_text(f"<div><a>Home</a></div><p>{text}</p><div><a>More</a></div>", grow(LABELLED)) == text


@pytest.mark.parametrize("wrapper", ["div class='site has-sidebar'", "div class='sidebar-right'", "form id='page'"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_a_wrapper_around_the_page_is_not_boilerplate(wrapper, holder):
    page = f"<{wrapper}>{NAV}<{holder}><div class='entry-header'>{TITLE}</div>{REST}</{holder}>{BESIDE}</{wrapper.split()[0]}>"
    assert main_text(page, grow(LABELLED)) == WHOLE


@pytest.mark.parametrize("holder", ["article class='post category-social'", "article class='post tag-advertisement'",
                                    "article class='story category-newsletter'", "div class='social-science'", "div id='content' class='share'"])
def test_a_class_that_names_the_subject_keeps_the_article(holder):
    beside = "<div class='newsletter'><p>Get our best stories by mail</p></div><div class='ad'><p>Buy now</p></div>"
    page = f"{NAV}<{holder}>{TITLE}{REST}</{holder.split()[0]}>{beside}{BESIDE}"
    assert main_text(page, grow(LABELLED)) == WHOLE


def test_an_unclosed_button_ends_with_its_section():
    page = f"<div><div><button><div>Menu</div></div></div><div>{TITLE}{REST}</div>"
    assert main_text(page, grow(LABELLED)) == WHOLE


def test_without_class_names_the_tree_tells_menus_from_text():
    menu = "<div><a href='/'>Home</a></div><div><a href='/a'>About us</a></div>"
    page = f"{menu}<div>{TITLE}{REST}</div>{menu}"
    assert main_text(page, grow(LABELLED)) == WHOLE
    assert main_text(page, True) != WHOLE
