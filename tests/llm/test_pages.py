"""Web archive, main text and sharding."""

from __future__ import annotations

import hashlib

import pytest

from ebbtide.llm import pages, sharding, warc
from ebbtide.llm.storage import new_folder
from pyspark.sql import functions as F


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows or [], "page_id long, url string, html string")


def test_archive_gives_back_every_record(spark, table):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (4, "http://a/4\r\nX: y", long), (2, None, long), (3, "http://a/3", "short"), (5, "u", "short"), (6, "u", None)]
    path = new_folder(spark, "test-archive")
    warc.write_archive(table(*rows), path)
    found = {r.page_id: r for r in warc.read_archive(spark, path).withColumn("type", warc.header_field("WARC-Type"))
             .withColumn("refers", warc.header_field("WARC-Refers-To")).collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: html or "" for i, _, html in rows}
    assert {i: (r.type, r.refers) for i, r in found.items()} == {
        1: ("revisit", "<urn:page:4>"), 2: ("revisit", "<urn:page:4>"), 4: ("response", None), 3: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all(r.verified for r in found.values()) and spark.read.parquet(f"{path}/payloads").count() == 3
    assert "\r\nX:" not in found[4].header and hashlib.sha1(long.encode()).hexdigest() in found[1].header


def test_main_text(table):
    article = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Title</h1>"
               "<p><b>One &amp;\n two<br>three<p>Four</p><div class=\"comments\">me too</div><form>Send</form></article><footer>f</footer></body>")
    plain = "<body><div>Site name</div><div>Menu entry</div><p>{}</p><div>Imprint</div></body>"
    rows = [(1, "http://h/a/1", article), (2, "http://h/a/2", None), (3, "http://p/x/1", plain.format("first")), (4, "http://p/x/2", plain.format("second")),
            (5, None, "<p>alone"), (6, "http://q/1", "<head><title>x</title><body><p>no end")]
    got = {r.page_id: r.text for r in pages.main_text(table(*rows)).collect()}
    assert got == {1: "Title\n\nOne & two three\n\nFour", 2: "", 3: "first", 4: "second", 5: "alone", 6: "no end"}
    assert pages.main_text(table()).count() == 0


@pytest.mark.parametrize("html", [
    '<body class="has-sidebar"><nav>Menu</nav><article>Text</article>',
    '<body class="sidebar"><nav>Menu</nav><article>Text</article>',
    '<div id="header-and-content"><nav>Menu</nav><article>Text</article></div>',
    '<div class="header"><p>Menu</p><article>Text</article></div>',
    '<article class="post share-enabled">Text<div class="share">Send</div></article>',
    '<article class="post share">Text</article><article class="teaser"></article>',
    '<main class="search"><div class="header"><article>Text</article></div></main>',
    '<span class="notice"><article>Text</article></span>',
    '<article>Text<div class="comments"><article class="comment">Me too</article></div></article>',
    '<article>Text</article><div class="related"><article>Another</article></div>',
    '<article>Text</article><div class="site_footer">Imprint</div>',
    '<p>Text <span class="ad">Buy</span></p>',
])
def test_names_of_elements_do_not_hide_the_article(html):
    assert pages.main_lines(pages.Lines(html).lines) == ["Text"]


@pytest.mark.parametrize("html, lines", [
    ('<article><h2 id="navigation">Finding the way</h2>Text<h2 id="related" class="related">Related work</h2></article>', ["Finding the way", "Text", "Related work"]),
    ('<article><div class="header"><h1>Title</h1></div>Text</article>', ["Title", "Text"]),
    ('<article>Text<section id="search">How to search</section></article>', ["Text", "How to search"]),
    ('<article><pre><code>x = 1 <span class="token comment"># one</span></code></pre>and <code><span class="comment">#</span></code></article>', ["x = 1 # one", "and #"]),
    ('<form><nav>Menu</nav><article>Text<form>Send</form></article><button>Go</button></form>', ["Text"]),
    ('<form action="/"><nav>Menu</nav><p>Text<button>Go</button></form>', ["Text"]),
    ('<p>Text</p><form>Your name</form>', ["Text"]),
])
def test_parts_of_an_article_stay(html, lines):
    assert pages.main_lines(pages.Lines(html).lines) == lines


def test_comparison_decides_about_doubtful_parts_of_an_article():
    page = '<article><p>{}</p><div class="notice">{}</div><div class="related">Read more</div></article>'
    a, b = (pages.Lines(page.format(*texts)).lines for texts in (("One", "A notice of the death of a poet"), ("Two", "Shop closed")))
    assert pages.main_lines(a, None, b) == ["One", "A notice of the death of a poet"]
    assert pages.main_lines(a) == ["One"]


def test_articles_among_comments_do_not_hide_a_text_without_a_mark():
    html = '<div>Text</div><div id="comments"><article class="comment-body">Me too</article></div>'
    assert pages.main_lines(pages.Lines(html).lines)[0] == "Text"


def test_common_lines_are_a_longest_subsequence():
    assert pages.common_lines(list("abcbdab"), list("bdcaba")) and len(pages.common_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert pages.common_lines(list("abc"), list("xyz")) == set()


def test_cheapest_flow_keeps_what_fits():
    flow = sharding.cheapest_flow({0: 100, 1: 10, 7: 40}, [50, 50, 50])
    assert flow[0, 0] == 50 and flow[1, 1] == 10 and sum(flow.values()) == 150
    assert [sum(v for (_, j), v in flow.items() if j == k) for k in range(3)] == [50, 50, 50]


def _shards(rows):
    shards: dict[int, list] = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    return shards


@pytest.mark.parametrize("block_rows", [1_000_000, 40])
def test_resharding(spark, documents, block_rows):
    docs = documents(*[f"{n if n > 300 else n // 2} " + "x" * (n % 97) for n in range(4000)], None, *["y" * 300] * 90)
    rows = sharding.reshard(docs, F.col("doc_id") % 3, 5, new_folder(spark, "test-shards"), block_rows=block_rows).collect()
    assert sorted(r.doc_id for r in rows) == list(range(4091))
    shards = _shards(rows)
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(shards) == 5 and max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert len({(r.text or "", r.shard) for r in rows}) == len({r.text or "" for r in rows})
    stayed = sum(r["size"] for r in rows if r.shard == r.old_shard)
    # 60 percent fit where they lie; the copies that all shards hold must move together.
    assert stayed > 0.53 * sum(sizes)
    assert sharding.reshard(documents(), F.lit(0), 5, new_folder(spark, "test-shards")).count() == 0


def test_files_that_keep_their_rows_are_not_written(spark, documents):
    # Shards 0 to 2 are full, shard 3 holds twice as much, shard 4 is new.
    docs = documents(*[f"{n} " + "x" * 50 for n in range(5000)]).withColumns({"Size": F.lit("own"), "shard": F.lit("own"), "_block": F.lit(1)})
    old = F.least(F.floor(F.col("doc_id") / 1000), F.lit(3))
    path = new_folder(spark, "test-shards")
    found = sharding.reshard(docs, old, 5, path)
    rows = found.collect()
    assert {r.old_shard for r in spark.read.parquet(path).select("old_shard").distinct().collect()} <= {0, 1, 2, 3}
    assert len(rows) == 5000 and len(_shards(rows)) == 5 and {(r.Size_in, r.shard_in) for r in rows} == {("own", "own")}


def test_moved_bytes_are_the_fewest():
    # Blocks of one byte can follow any flow, so the cheapest one is reached exactly.
    for old in ([9, 1, 2], [4, 4, 4], [0, 0, 12], [12], [3, 3, 3, 3]):
        blocks = [(i, b, 1) for i, size in enumerate(old) for b in range(size)]
        placed = sharding.place_blocks(blocks, 3)
        least = sum(old) - sum(min(n, 4) for n in old[:3])
        assert sum(i != j for (i, _), j in placed.items()) == least
        assert [list(placed.values()).count(j) for j in range(3)] == [4, 4, 4]
