"""Main text of made-up pages."""

import math
import random
import time
from itertools import product

import pytest

from pagetables.llm.dom import Page
from pagetables.llm.labelled_pages import labelled_page
from pagetables.llm.main_text import _evidence, extract_text, fit_tree

MODEL = fit_tree(labelled_page(seed) for seed in range(400))
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First<br>line   of <b>text<p>Second
one that is long enough to be read by many people on this page.</p><div class=comments><p>Nice!</p></div></article>
<footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert MODEL.main_text(PAGE) == ("A & B\nFirst line of text\n"
                                     "Second one that is long enough to be read by many people on this page.")


LONG = "This paragraph of ordinary prose is long enough to be an article's text and nothing else on a page."
TEXT = f"<h1>Title</h1><p>{LONG} 1</p><p>{LONG} 2</p><p>{LONG} 3</p>"
AROUND = "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>{}<footer><p>&copy; us</p></footer>"


@pytest.mark.parametrize("layout", ["{}", "<div><div>{}</div></div>", "<main><section>{}</section></main>",
                                    "<main><section><h2>Part</h2></section><section>{}</section></main>"])
def test_layouts(layout):
    want = ["Part"] * ("Part" in layout) + ["Title", *(f"{LONG} {i}" for i in (1, 2, 3))]
    assert MODEL.main_text(f"<body>{layout.format(TEXT)}</body>").split("\n") == want
    assert MODEL.main_text(f"<body>{AROUND.format(layout.format(TEXT))}</body>").split("\n") == want


def test_tables_links_and_lists_of_an_article():
    html = (f"<article>{TEXT}<table><tr><th>Year<th>Sum<tr><td>1999<td>12</table><p><a href=/x>The whole report</a>"
            "</p><div class=read-more>More on this below</div><ul><li>One thing<li>Another</ul><p>End</p></article>")
    assert MODEL.main_text(f"<body>{AROUND.format(html)}</body>").split("\n")[4:] == [
        "Year", "Sum", "1999", "12", "The whole report", "More on this below", "One thing", "Another", "End"]


def test_marginals_equal_a_sum_over_all_labellings():
    page = Page("<div><p>Some text</p><ul><li><a href=/>x</a><li>y</ul></div><aside>z</aside>")
    total, content = 0.0, [0.0] * len(page.nodes)
    signs = [sum(MODEL.evidence.get(s, 0.0) for s in found) for found in _evidence(page)]
    for labels in product((0, 1), repeat=len(page.nodes)):
        p = math.prod(1 / (1 + math.exp(-s if c else s)) for s, c in zip(signs, labels))
        p *= math.prod(MODEL.around(page, n.parent)[labels[n.parent]][c]
                       for n, c in zip(page.nodes, labels) if n.parent >= 0)
        total += p
        content = [x + p * c for x, c in zip(content, labels)]
    assert MODEL.marginals(page) == pytest.approx([x / total for x in content])


def test_many_open_elements_and_stray_ends_take_no_long():
    began = time.perf_counter()
    Page("<div>" * 20_000 + "</b>" * 20_000)
    assert time.perf_counter() - began < 3


def test_head_without_end_tag():
    assert MODEL.main_text(PAGE.replace("</head>", "")) == MODEL.main_text(PAGE)
    assert MODEL.main_text(PAGE.replace("</head><body>", "")) == MODEL.main_text(PAGE)
    for start in ("Plain text", "<b>Plain</b> text", "<p>Plain text"):
        assert [b[1] for b in Page("<head><title>T</title><meta x>\n" + start).blocks] == ["Plain text"]


def test_most_blocks_of_unseen_pages():
    hits = total = 0
    for seed in range(1000, 1100):
        html, content = labelled_page(seed)
        found = set(MODEL.main_text(html).split("\n")) - {""}
        hits += len(found & content)
        total += len(found | content)
    assert hits > 0.95 * total


def test_any_markup_is_read():
    r = random.Random(0)
    pieces = ["<", ">", "<p>", "</p", "<![if x]>", "<![ x>", "<!--", "-->", "<!x", "&#x;", "&#0;", "<a b='", "</", "t", "<?"]
    for _ in range(2000):
        MODEL.main_text("".join(r.choices(pieces, k=r.randint(0, 12))))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, PAGE, None), (3, PAGE, None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"), MODEL).collect()
    assert [(g.page_id, g.n_chars > 0) for g in got] == [(1, False), (2, False), (3, True), (3, True)]
    assert got[0].text == ""
