"""Main text extraction: held-out page layouts, odd markup and whole tables."""

import html
import random
import re

import pytest

from courtside.llm import main_text as M
from courtside.llm.labelled_pages import LABELLED_PAGES

PAGES = "page_id long, url string, html string, text string, n_chars string"


def main(page):
    return M.content(page, M.default_weights(), {})


@pytest.mark.parametrize("left_out", range(len(LABELLED_PAGES)))
def test_labelled_pages(left_out):
    """Weights learned from all pages give back each page's labelled text."""
    page = LABELLED_PAGES[left_out]
    pieces = M.runs(page, False, lambda name, attributes, parent: (lambda label: label[1] == "main" if label else parent)(M._LABEL.search(attributes)))
    want = " ".join("".join(" " * block + text for text, is_main, block, _ in pieces if is_main).split())
    assert main(page) == html.unescape(want)


# Made-up pages, laid out in other ways than the labelled ones.
LAYOUTS = [
    "<body><header><a>My site</a><nav><a>One</a> <a>Two</a></nav></header><main><article>{}</article></main><aside>Popular today</aside><footer>&copy; us</footer></body>",
    "<body><div id='top-menu' class='menu'>One Two Three</div><div class='ad'>Buy this very good thing now</div><div id='content'>{}</div><div class='sidebar'><p>Archive</p></div><div id='footer'>&copy; us</div>",
    "<body><nav class='navbar'><ul><li>One</li></ul></nav><div class='container'><div class='row'><div class='post-body'>{}<form><label>Mail</label></form></div></div></div>"
    "<section id='comments'>" + "<p>I think so too and would like to add much more to it.</p>" * 40 + "</section></body>",
    "<div class='cookie-notice'>We use cookies here</div><article>{}<footer>Tags: a, b</footer></article><div class='comments'><article><p>Nice one</p></article></div><script>var a='<p>x</p>'</script>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_held_out_layouts(layout):
    rng = random.Random(layout)
    for _ in range(30):
        blocks = [" ".join(rng.choice(["wood", "river", "a", "of", "stone", "A&B"]) for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(1, 9))]
        inner = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<p><b>{}</b><br></p>\n", "<ul><li>{}</ul>"]).format(html.escape(b)) for b in blocks)
        assert main(layout.format(inner)) == " ".join(blocks)


@pytest.mark.parametrize("page, want", [
    ("", ""), ("plain words", "plain words"), ("<p>a<b>b</b>c<p>d", "abc d"), ("<article>a &lt; b &amp; c&nbsp;d</article>", "a < b & c d"),
    ("<article>1 < 2 and 3 > 2</article>", "1 < 2 and 3 > 2"), ("<article>x<!-- <p>no</p> -->y</article>", "xy"), ("<article>x<!-- no", "x"),
    ("<article>x<script>if (a<b) '</p>'</script>y<style>p{</style></article>", "xy"), ("<article>x<p class='", "x"), ("<script>never ends", ""),
    ("<nav>Menu only</nav>", ""), ("<ARTICLE><P TITLE='a > b'>Up</P></ARTICLE>", "Up"), ("<article>\n a\t\tb <br>c</article></div></div>", "a b c")])
def test_odd_markup(page, want):
    assert main(page) == want


def test_long_odd_pages_end():
    for part in ("<", "<!--", "<p class='", "<div>", "</p", "<script>", "&am"):
        assert len(main(part * 100_000)) < 400_000


def test_extract(spark):
    page = "<nav>Menu</nav><article><p>Zoë 🙂 reads.</p></article>"
    rows = [(1, "u", page, "x", "y"), (1, "u", page, "x", "y"), (None, None, None, None, None), (2, "", "", "x", "y")]
    got = M.extract(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", "Zoë 🙂 reads.", 12), (1, "u", "Zoë 🙂 reads.", 12), (None, None, "", 0), (2, "", "", 0)], key=str)
    assert M.extract(spark.createDataFrame([], PAGES)).count() == 0


def test_stored_pages(spark, small):
    """The stored pages hold their text in an article element."""
    for row in M.extract(spark.read.parquet(f"{small}/pages.parquet")).join(spark.read.parquet(f"{small}/pages.parquet"), "page_id").collect():
        article = re.sub("</?b>", "", re.search("<article>(.*)</article>", row["html"], re.S)[1])
        assert row["text"] == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
