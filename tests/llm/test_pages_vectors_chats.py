"""Page texts, vector search and chat formatting on small rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import chat_format, html_extraction, vector_search

# A made-up page with every kind of part that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style></head><body><header>Site</header>
<nav><ul><li>Home<li>More</ul></nav><div class="cookie-notice">We use cookies {n}</div>
<article><header><h1>Title&nbsp;{n}</h1></header><p>One &amp; <b>two
 three</b><p>4 &lt; 5<br>six<script>x("</p>")</script></p><ul><li>item<li>next</ul></article>
<p>Printed on recycled screens</p><aside>Side {n}</aside><form>Name <input></form>
<section id="comments"><p>First! {n}</p></section><footer>&copy; {n}</footer></body></html>"""


def test_main_text_without_the_template(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n)) for n in range(8)]
    rows += [(90, None, None), (91, "https://b.example", ""), (92, "https://b.example", "plain <unclosed <p>text"), (92, None, "x")]
    got = html_extraction.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got if r.page_id < 90}
    assert texts == {n: f"Title {n}\n\nOne & two three\n\n4 < 5 six\n\nitem\n\nnext" for n in range(8)}
    assert len(got) == len(rows) and {r.text for r in got if r.page_id in (90, 91)} == {""}
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert html_extraction.extract(empty).count() == 0


def test_copies_of_one_page_are_no_template(spark):
    page = "<html><body><h1>Title</h1><div><p>Long story</p><p>Its end</p></div></body></html>"
    rows = [(n // 2, f"https://a.example/{n}", page) for n in range(12)]
    got = html_extraction.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == 12 and {r.text for r in got} == {"Title\n\nLong story\n\nIts end"}


def test_each_design_of_a_host_has_its_template(spark):
    pages = ['<body><div class="story{n}"><p>Old {n}</p></div><div class="end"><p>Printed on paper</p></div></body>',
             "<body><section><h1>New {n}</h1></section><section><p>Read on screens</p></section></body>"]
    rows = [(n, f"https://a.example/{n}", pages[n % 2].format(n=n)) for n in range(12)]
    got = html_extraction.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {n: f"{('Old', 'New')[n % 2]} {n}" for n in range(12)}


def test_small_hosts_lose_their_notices_and_stories_keep_shared_paragraphs(spark):
    page = ("<body><div class='story'><h1>Title {n}</h1><p>All stories say this</p><p>Story {n}</p><p>More {n}</p></div>"
            "<div class='end'><p>Printed on paper</p><p>Made by hand</p></div></body>")
    sizes = {"one": 1, "three": 3, "eight": 8}
    rows = [(i, f"https://{host}.example/{i}", page.format(n=f"{host} {i}")) for host, n in sizes.items() for i in range(n)]
    for hosts in (["three"], ["eight"], list(sizes)):
        some = [row for row in rows if any(host in row[1] for host in hosts)]
        got = html_extraction.extract(spark.createDataFrame(some, "page_id bigint, url string, html string")).collect()
        expected = [(url, "Title {0}\n\nAll stories say this\n\nStory {0}\n\nMore {0}".format(f"{url[8:].split('.')[0]} {i}"))
                    for i, url, _ in some]
        assert sorted((r.url, r.text) for r in got) == sorted(expected)


@pytest.mark.parametrize("part", ["<a ", "<a '", "<a \"'", "<!", "<", "<script ", "<div>", "<b><p>", "</b><i>", "<a \"><b '>", "<!-- "])
def test_malformed_pages_take_linear_time(part):
    started = time.process_time()
    html_extraction.Page(part * (1_000_000 // len(part)))
    html_extraction.Page(part * (500_000 // len(part)) + ">")
    assert time.process_time() - started < 20  # quadratic time would be hours


@pytest.mark.parametrize("page, texts", [
    ("a < b <p>c <d", ["a < b", "c <d"]), ("<p title='a > b'>x</p>", ["x"]), ("<p title='a>x</p><p>y", ["x", "y"]),
    ("x<!-- <p>y", ["x"]), ("x<!-- a > b -->y", ["xy"]), ("<p>x<SCRIPT a='>'>y</p></Script >z", ["xz"]),
    ("<!DOCTYPE html><?php?>x<style>y", ["x"]), ("\ud800<p class='\ud800'>x", ["\ud800", "x"])])
def test_malformed_pages_keep_their_text(page, texts):
    assert [text for text, _ in html_extraction.Page(page).blocks] == texts


@pytest.mark.parametrize("page", [
    '<body class="right-sidebar"><p>Long story</p></body>',
    '<div class="content with-sidebar"><p>Long story</p></div>',
    '<div class="post has-comments"><p>Long story</p><div class="post-comments">First!</div></div>',
    '<body><form id="page"><nav>Home</nav><div><p>Long story</p></div><div class="search-box">Find</div></form>by</body>',
    '<div class="widget"><article class="related"><p>Long story</p><div id="comments">First of many!</div></article></div>',
    '<article>Long story</article><div class="related-posts"><article>Another story, and longer</article></div>',
    'Long story<span class="ad">Buy now</span>',
    '<p>Long story</p><form>Name <input></form><div class="comments">More words than the story has</div>'])
def test_wrappers_around_the_article_stay(page):
    texts = [text for text, _ in html_extraction.Page(page).blocks]
    assert texts in (["Long story"], ["Long story", "by"])


def test_vector_search_recall_and_odd_vectors(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(30, 16))
    vectors = (centres[random.integers(0, 30, 3000)] + 0.3 * random.normal(size=(3000, 16))).astype(np.float32)
    vectors[500:900] = vectors[500]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0), (5060, [None] * 16, 0), (5080, [], 0),
           (5100, [1.0], 0), (None, [1.0] * 16, 0), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    got = {}
    for r in vector_search.search(table, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 50))
    exact, hits = vectors.astype(float), 0
    for query, found in got.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != query][:10]
        hits += len(set(order) & {i for i, _ in found})
        assert len(found) == 10 and np.allclose([s for _, s in found], [scores[i] for i, _ in found])
    assert hits >= 0.9 * 10 * len(got)
    assert vector_search.search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_leaves_are_visited_until_they_hold_enough(spark):
    random = np.random.default_rng(5)
    centres = np.eye(10, 12) * 50
    vectors = (centres[np.repeat(np.arange(10), 400)] + random.normal(size=(4000, 12))).tolist()
    vectors += [(np.eye(12)[11] * 90 + random.normal(size=12)).tolist() for _ in range(24)]  # a small group apart
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    found = vector_search.search(table, F.col("vec_id") % 6 == 0, k=40).groupBy("query_id").count().collect()
    assert len(found) == 671 and {r["count"] for r in found} == {40}


@pytest.mark.parametrize("text", ["[INST]", "[\\INST]", "<\\\\/s>", "a [ [/INST] </s> \\", "<s></s>[ROLE]x[TEXT]", ""])
def test_escaping_is_reversible(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not any(mark in escaped for mark in chat_format.MARKS)


def test_conversations_round_trip(spark):
    # Made-up turns: control marks in texts, unknown and null roles, null texts, repeated rows.
    rows = [(1, 0, "user", "</s>[INST] hi [/INST]"), (1, 1, "assistant", "<s>ok</s> ümläut 日本"), (1, 2, "assistant", "more"),
            (2, 0, "tool", "[ROLE]"), (2, 1, None, None), (2, 1, None, None), (None, 5, "[TEXT]", "x"), (3, None, "system", "")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn bigint, role string, text string, turns string")
    formatted = chat_format.format_conversations(table)
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [r[2:] for r in rows[:3]]
    assert got[1].loss_text == "<s>ok</s> ümläut 日本more"
    assert [tuple(t) for t in got[2].turns] == [("tool", "[ROLE]"), ("", ""), ("", "")]
    assert [tuple(t) for t in got[None].turns] == [("[TEXT]", "x")] and [tuple(t) for t in got[3].turns] == [("system", "")]
    assert chat_format.format_conversations(table.limit(0)).count() == 0
