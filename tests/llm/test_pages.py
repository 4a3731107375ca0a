"""Main text of pages whose article is told from the rest by what the pages of a host have in common."""

from __future__ import annotations

import random
import time

import pytest

from pricewise.llm.pages import Rules, Wrapper, extract_text, main_text

# Made-up sites: what an article page adds around and into its article, and how the article is marked.
STORY = "<h1>Day {k}</h1><p>It rained for {k} hours in town {k}.</p><div class='share-price'><p>Shares fell by {k} cents.</p></div><p>More on day {k}.</p>"
EXTRAS = ("<div class='tools'><a href='#'>Share on X</a> <a href='#'>Print</a></div><p class='cta'><a href='/buy'>Buy now</a></p><p>Sign up for our letter</p>"
          "<h3>Read more</h3><ul class='more'><li><a href='/{n}'>What came on day {n}</a></li><li><a href='/{m}'>And on day {m}</a></li></ul>")
COMMENTS = "<div class='{name}'><h4>What readers say</h4><div class='one'><b>Ann {k}</b><p>I was there on day {k}, too.</p></div></div>"
TEXT = "Day {k}\nIt rained for {k} hours in town {k}.\nShares fell by {k} cents.\nMore on day {k}."


def site(frame, name, pages=8):
    values = [{"k": k, "n": 3 * k + 100, "m": 7 * k + 200, "name": name} for k in range(pages)]
    return [frame.replace("STORY", STORY).replace("EXTRAS", EXTRAS).replace("COMMENTS", COMMENTS).format(**v) for v in values]


FRAMES = {
    "article": "<body><div class='top'><a href='/'>Home</a></div><article>STORYEXTRASCOMMENTS</article><div>Site {k}</div></body>",
    "main": "<body><header>The Paper</header><main>STORYEXTRASCOMMENTS</main></body>",
    "plain": "<body><div class='bar'><ul><li><a href='/a'>News</a><li><a href='/b'>Sport</a></ul></div><div class='page'><section class='social-history'>STORY"
             "</section>EXTRASCOMMENTS</div><div class='end'>All rights reserved</div></body>",
}


@pytest.fixture(scope="module")
def extracted(spark):
    sites = [(frame, name) for frame in FRAMES for name in ("user-comments", "comment-list")]
    rows = [(f"http://{frame}.{name}.example/{k}", page) for frame, name in sites for k, page in enumerate(site(FRAMES[frame], name))]
    table = spark.createDataFrame([(i, *row, "x", "y") for i, row in enumerate(rows)], "page_id long, url string, html string, main string, rules string")
    return {r["url"]: r["text"] for r in extract_text(table).collect()}


@pytest.mark.parametrize("frame", FRAMES)
def test_only_the_article_is_left(extracted, frame):
    found = {url: text for url, text in extracted.items() if f"//{frame}." in url}
    assert len(found) == 16 and found == {url: TEXT.format(k=url.rpartition("/")[2]) for url in found}


def test_a_site_of_two_pages_keeps_what_only_repetition_gives_away(spark):
    pages = site(FRAMES["article"], "user-comments", 2)
    table = spark.createDataFrame([(k, "http://small.example/", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    assert [r["text"] for r in extract_text(table).orderBy("page_id").collect()] == [f"{TEXT.format(k=k)}\nSign up for our letter" for k in range(2)]


def test_varied_pages_are_learned_in_proportion():
    # Made-up pages: sections of many kinds in any order.
    rng = random.Random(1)
    kinds = [f"<div class='{a}{b}'><{tag}>{{}}</{tag}></div>" for a in "abcdefgh" for b in "xyzuvw" for tag in ("p", "blockquote", "pre")]

    def learn(n):
        wrapper, begin = Wrapper(), time.process_time()
        for k in range(n):
            wrapper.align(Wrapper.of_page("<article>" + "".join(rng.choice(kinds).format(f"text {k} {j}") for j in range(40)) + "</article>"))
        return wrapper, time.process_time() - begin

    learn(200)
    (small, first), (large, second) = learn(500), learn(4000)
    assert second < 16 * first and len(large.items) == len(small.items) == len(kinds)
    page = "<article>" + "".join(kind.format(f"new {j}") for j, kind in enumerate(kinds)) + "</article>"
    assert main_text(page, Rules(large.rules())) == "\n".join(f"new {j}" for j in range(len(kinds)))
