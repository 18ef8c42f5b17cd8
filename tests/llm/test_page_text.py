import html
import itertools
import os
import random
import re

import pyarrow.parquet as pq

from cohortlift.llm.page_text import blocks_of, costs, extract_text, main_text, minimum_cut


def test_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 7)
        gain = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return sum(max(g, 0) if not s else max(-g, 0) for g, s in zip(gain, side, strict=True)) + sum(c for a, b, c in edges if side[a] != side[b])

        best = min(cost(side) for side in itertools.product((False, True), repeat=n))
        assert abs(cost(minimum_cut(gain, edges)) - best) < 1e-6


def test_articles_of_the_pages_table():
    """These pages keep their article in one element, so a plain search finds the same text."""
    pages = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")).to_pylist()
    for page in pages:
        inner = re.search(r"<article>(.*?)(?:</article>|\Z)", page["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<br>", " ", x).replace("<b>", "").replace("</b>", "")).split()) for x in re.split(r"</?(?:p|h1)>", inner)]
        assert main_text(page["html"]) == "\n\n".join(b for b in blocks if b), page["page_id"]


# An invented page without an article element.
PAGE = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice">We use cookies to make this site better for every reader of it, please agree.</div>
<ul class=menu><li><a href=1>One</a><li><a href=2>Two</a></ul>
<div id="text"><h2>A long walk</h2><p>The first paragraph tells at length how the walk began, &amp; who came along that day.
<p>Short one.<p>The second long paragraph goes on about hills, rivers and the weather, as such <a href=x>texts</a> do.</div>
<form action=s><p>Your name, your address and all that we would like to know about you, dear reader.</form>
<div class="comments"><p>I have walked there too and I must say that it was a very nice walk with my dog indeed.</p></div>
<footer>All rights reserved by the people who made this page and keep it running.</footer><script>if (a<b) "</p>"</script>"""


def test_page_without_article_element():
    assert main_text(PAGE) == (
        "A long walk\n\nThe first paragraph tells at length how the walk began, & who came along that day.\n\nShort one.\n\n"
        "The second long paragraph goes on about hills, rivers and the weather, as such texts do."
    )


def test_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "<", "<p", "<!-- open", "<script>x", "<nav><a href=x>y</a></nav>")] == ["", "", "", "", "", "", ""]
    assert main_text("<article>" + "<p>word " * 20_000).count("word") == 20_000
    rows = [(1, "old", "<article><p>a  b</p>"), (1, "old", "<article><p>a  b</p>"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, text string, html string")
    assert sorted(tuple(r) for r in extract_text(pages).collect()) == [(1, "a b"), (1, "a b"), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0


# Sentences made up for the test.
LONG = "This sentence goes on for a while about the river, the mill beside it and the people who once worked there."


def test_names_alone_do_not_decide():
    for opening in ('<div class="social-history">', '<section id="search-for-meaning">'):
        assert main_text(f"<article><p>{LONG}</p>{opening}<p>{LONG}</p><p>So it was.</p></article>") == "\n\n".join([LONG, LONG, "So it was."])
    comments = f'<div class="comment-list"><p>{LONG}</p></div>'
    assert main_text(f"<article><p>{LONG}</p>{comments}</article>") == LONG


def test_pages_in_a_form_and_elements_left_open_keep_their_text():
    assert main_text(f"<form><div><p>{LONG}</p><p>{LONG}</p></div></form>") == f"{LONG}\n\n{LONG}"
    for tag in ("button", "svg"):
        assert main_text(f"<article><p>{LONG}</p><{tag}><p>{LONG}</p></article>") == f"{LONG}\n\n{LONG}"


def test_the_cut_improves_on_single_blocks():
    """Pages without an article element: short paragraphs among long ones, and short notes around them."""
    rng, right, alone = random.Random(3), 0, 0
    for _ in range(100):
        body = [LONG if rng.random() < 0.7 else rng.choice(["So it was.", "Nobody knew.", "A mill"]) for _ in range(8)]
        page = f"<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><div>{''.join(f'<p>{x}</p>' for x in body)}</div><div class=footer><p>All rights reserved.</p></div>"
        blocks = blocks_of(page)
        alone += [b.text for b, gain in zip(blocks, costs(blocks), strict=True) if gain > 0] == body
        right += main_text(page) == "\n\n".join(body)
    assert right >= 80 and right >= alone + 50


def test_broken_tags_take_linear_time():
    for piece in ('<a "', "<p class='x", '<a b="c>', "<button>", "<!-"):
        main_text(piece * (1_000_000 // len(piece)))
