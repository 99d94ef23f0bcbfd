"""Main text of web pages made up for the tests: with landmarks, without them, and broken ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from clusterscope.llm.page_wrappers import align, expression, extract_articles, infer_wrappers, merge_wrappers, page_blocks, page_wrapper


def plain_site(i: int) -> str:
    """A page without any landmark element: only its neighbours tell what is template."""
    words = " ".join(f"w{i}x{k}" for k in range(40))
    return (f'<html><head><title>t</title></head><body><div class="top"><a href="/">Home</a> <a href="/x">About</a></div><div class="mid">'
            f'<h1>Title {i}</h1><div>Share this story</div><p>{words}</p>{"<h2>More</h2><p>Again " + words + "</p>" if i % 2 else ""}</div>'
            f'<div class="comments"><p>I disagree {words} {words}</p></div><div class="end">All rights reserved</div></body></html>')


def texts(spark, pages: list[tuple]) -> dict:
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({"host": F.lit(1), "text": F.lit("x")})
    return {r.page_id: r.text for r in extract_articles(table).collect()}


def test_blocks_of_broken_markup():
    html = ('<!-- <p>no</p> --><body><p title="a > b">One <b>bo</b>ld &amp; &lt;i&gt;<br>x &copy y<p>Two<script>var t = "</p><p>no";</script> '
            '< three</p></div><ul><li>a<li><a href=x>bc</a></ul>end')
    assert [(text, linked) for _, text, linked in page_blocks(html)] == [
        ("One bold & <i> x © y", 0), ("Two < three", 0), ("a", 0), ("bc", 2), ("end", 0)]
    assert page_blocks(None) == page_blocks("") == page_blocks("<script>only") == []


def test_wrapper_of_a_site():
    pages = [page_wrapper(page_blocks(plain_site(i))) for i in range(4)]
    wrapper = reduce(merge_wrappers, pages)
    text = expression(wrapper)
    assert text == expression(reduce(merge_wrappers, reversed(pages)))
    assert text.startswith("<html><body><div.top>=</><div.mid><h1>#</><div>=</>") and "<h2>=</>?" in text
    assert align([["a"], ["b"]], [["a"], ["c"], ["b"]]) == [["a"], ["c"], ["b"]]
    assert align([["a"], ["b"]], [["b"], ["a"]]) == [["a", "b"]]


def test_article_without_landmarks(spark):
    got = texts(spark, [(i, "http://plain.example.org/x", plain_site(i)) for i in range(6)])
    for i, text in got.items():
        assert text.startswith(f"Title {i} w{i}x0") and "disagree" not in text and "Share" not in text and "rights" not in text and "Home" not in text
        assert ("Again" in text) == (i % 2 == 1)


def test_article_with_landmarks(spark):
    page = ('<body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav><div id="cookie-notice">We use cookies.</div><form><main>'
            '<article><header><h1>Head</h1></header><div class="ad">Buy</div><p>Body <a href=x>link</a>.</p><p>Same words.</p><aside>See also</aside>'
            '<section class="comments"><article><p>First!</p></article></section><footer>Tags</footer></article></main></form><footer>End</footer></body>')
    got = texts(spark, [(i, "https://a.example.org", page) for i in range(5)])  # copies alone do not make a template
    assert set(got.values()) == {"Head Body link. Same words."}


def test_odd_pages(spark):
    long = "<article>" + "<p>word word</p>" * 50_000 + "</article>"
    rows = [(1, None, None), (2, None, ""), (3, "not a url", "just text"), (4, "http://b.example.org", long), (4, "http://b.example.org", long),
            (None, "http://b.example.org", "<p>no id"), (5, "http://c.example.org", "<script>x</script>")]
    assert texts(spark, rows) == {1: "", 2: "", 3: "just text", 4: " ".join(["word word"] * 50_000), None: "no id", 5: ""}
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert extract_articles(table).count() == len(rows)
    assert extract_articles(table.limit(0)).count() == infer_wrappers(table.limit(0)).count() == 0
