import itertools
import random
import time

from salesmart.llm.extraction import cut, extract, main_text

#: A page made up for this test.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href=/>Home</a></header><nav class="menu"><ul><li><a href=/a>News</a></li><li><a href=/b>Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for all readers.</div>
<article><h1>Fish &amp; ships</h1><p>The harbour opened   again on Monday, after two weeks of <b>repairs</b>.</p>
<p>Boats came in from the north&nbsp;coast, and the market was full by noon.</p><p>It rained.</p></article>
<aside>Related stories you may like to read next</aside><div id="comments"><p>What a lovely report, thank you for writing it.</p></div>
<script>var x = "<p>no</p>";</script><footer>Copyright, all rights reserved.</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE).split("\n") == ["Fish & ships", "The harbour opened again on Monday, after two weeks of repairs.",
                                           "Boats came in from the north coast, and the market was full by noon.", "It rained."]


def test_odd_pages(spark):
    pages = [(1, "u", None, "t"), (2, None, "", "t"), (3, "u", "<p>" * 3000 + "Deep text stands here, in the end.", "t"), (4, "u", PAGE[:700], "t"), (4, "u", PAGE[:700], "t"), (None, "u", "<", "t")]
    got = extract(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got)
    assert [r.text for r in got if r.page_id in (1, 2)] == ["", ""]
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_names_of_the_layout_keep_the_article():
    for before, after in (('<body class="no-sidebar">', "<body>"), ('<div class="content has-sidebar"><article>', "<article>"), ('<body class="search-enabled">', "<body>")):
        assert main_text(PAGE.replace(after, before)) == main_text(PAGE)


def test_cut_costs_least():
    draw = random.Random(5)
    for _ in range(200):
        n = draw.randint(1, 8)
        leans = [draw.randint(-8, 8) / 4 for _ in range(n)]
        edges = [(a, b, draw.randint(1, 6) / 4) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.4]

        def cost(labels):
            return sum(abs(x) for x, y in zip(leans, labels) if x and (x > 0) != y) + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(cut(leans, edges)) == min(map(cost, itertools.product((False, True), repeat=n)))


def test_very_long_page():
    lines = ["Rain fell over the northern hills for most of the day.", "More", "Read on", "They left, in the end, without a word."]
    page = "<body>" + "".join(f"<div><p>{lines[k * k % 7 % 4]}</p></div>" for k in range(80_000))
    started = time.process_time()
    assert main_text(page).count("northern hills") > 20_000
    assert time.process_time() - started < 60
