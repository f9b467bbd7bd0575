"""Main text of small made-up pages."""

from __future__ import annotations

from coinstream.llm import main_text

PAGES = "page_id bigint, url string, html string, host string"


def _texts(spark, pages):
    frame = spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(pages)], PAGES)
    return [r.text for r in main_text.extract(frame).orderBy("page_id").collect()]


def test_blocks_entities_and_parts_left_out(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav>Menu</nav><div class="ad">Buy</div>
      <article><h1>Caf&eacute; &amp;  bar</h1><p><b>One<br>two <i>thr</i>ee<p>Next&nbsp;par<ul><li>a<li>b</ul>
      <form>Name</form><div id="comments">First!</div><!-- gone --></article><footer>(c)</footer></body></html>"""
    plain = "<div>Only <span>text</span></div>tail &#x1F600;"
    assert _texts(spark, [("http://a.example/1", page), (None, plain), ("x", None), ("", ""), ("y", "<" * 50 + "p>z"), ("z", "<div>" * 3000 + "deep")])[:4] == [
        "Café & bar\nOne two three\nNext par\na\nb", "Only text\ntail 😀", "", ""]


def test_comments_go_and_words_within_names_drop_nothing(spark):
    page = """<main><article><p>Story</p><p class="notice-period">Two months</p><div class="search-and-rescue">They looked</div>
      <section class="site-footer main">(c)</section><article class="comment">I disagree</article></article>
      <article class="comment odd">Me too</article></main>"""
    assert _texts(spark, [("http://a.example/1", page)]) == ["Story\nTwo months\nThey looked"]


def test_subtrees_common_to_a_site_go(spark):
    pages = [(f"https://site.example/{i}", f"<div><p>Welcome to <b>our</b> site</p></div><p>Story {i}</p>") for i in range(12)]
    other = [("https://small.example/", "<div><p>Welcome to <b>our</b> site</p></div>")]
    assert _texts(spark, pages + other) == [f"Story {i}" for i in range(12)] + ["Welcome to our site"]


def test_copies_of_an_article_are_no_template(spark):
    copies = [(f"https://site.example/copy/{i}", "<p>Welcome</p><h1>Storm</h1><p>It rained.</p>") for i in range(30)]
    pages = [(f"https://site.example/{i}", f"<p>Welcome</p><p>Story {i}</p>") for i in range(12)]
    assert _texts(spark, copies + pages) == ["Storm\nIt rained."] * 30 + [f"Story {i}" for i in range(12)]
