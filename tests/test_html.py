"""Block text and links of HTML, with the tree builder's rules."""

import random
import time

import pytest
from pyspark.sql import functions as F

from webdigest.functions.html import measure_blocks, parse_blocks, parse_links
from webdigest.operators.pages import block_stats, html_to_text

GOLDEN = [
    ("<h1> T </h1><div>skip</div><p>a <b>b</b></p><h4>no</h4>", "T\na b\n"),
    ("<article><p>A<br><p>B</p><p>C</p></article><footer>F</footer>", "ABC\nB\nC\n"),
    ("<p></p><p>&nbsp;x &amp; y&nbsp;</p>", "\nx & y\n"),
    ('<script>var t="<p>z</p>";</script><p>a<!-- c --><script>s</script>b</p>', "ab\n"),
    ("<H2>Up</H2><p>cut", "Up\ncut\n"),
    ("<div>only</div>", ""),
    ("<p>a</div>b</p>", "ab\n"),
    ("<div><p>x</div>y", "x\n"),
    ("<p>\r\n  <b>k</b>\t</p>", "k\n"),
    ("<pre><p>  </p></pre>", "\n"),
    ("<p>é &quot;q&quot; 😀</p>", 'é "q" 😀\n'),
]


def _text(html, nested=True):
    return "".join(b.strip() + "\n" for b in parse_blocks(html, nested))


@pytest.mark.parametrize("html,expected", GOLDEN)
def test_golden_text(html, expected):
    assert _text(html) == expected


def test_flat_gives_each_text_to_its_innermost_block():
    assert _text("<article><p>A<br><p>B</p><p>C</p></article>", nested=False) == "A\nB\nC\n"
    assert _text("<p>A<p>B</p>C</p>", nested=False) == "AC\nB\n"


def test_whitespace_only_nodes_collapse():
    assert parse_blocks("<p> <b>x</b>\n\n<i>y</i></p>") == [" x\ny"]


def test_links_in_order_with_entities_and_bare_href():
    html = (
        '<a href="x&amp;y">a</a><A HREF="">b</A><a>no href</a>'
        '<!-- <a href="c"> --><script>"<a href=s>"</script><a href>d</a><a name=n href=" sp ">e</a>'
    )
    assert parse_links(html) == ["x&y", "", "", " sp "]


def test_spark_text_and_stats(spark):
    rows = [(i, h) for i, (h, _) in enumerate(GOLDEN)] + [(99, None)]
    pages = spark.createDataFrame(rows, "page_id long, body string").withColumn("url", F.lit("https://a.test/"))
    got = {r.page_id: r.text for r in html_to_text(pages).collect()}
    assert got == {i: e for i, (_, e) in enumerate(GOLDEN)}
    stats = {r.page_id: r for r in block_stats(pages).collect()}
    assert stats[1].n_blocks == 3 and stats[1].text_chars == len("ABC\nB\nC\n")
    assert stats[2].n_empty == 1 and stats[5].n_blocks == 0 and stats[5].text_chars == 0


def test_page_table_totals(spark):
    # The stored sample pages: every page has an unclosed <p>, so nested text repeats.
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet")
    pages = spark.read.parquet(path).withColumnRenamed("html", "body")
    stats = block_stats(pages).agg(F.sum("n_blocks").alias("b"), F.sum("text_chars").alias("c")).first()
    assert (stats.b, stats.c) == (2608, 1673132)
    text = html_to_text(pages).agg(F.sum(F.length("text")).alias("c")).first()
    assert text.c == 1673132


def test_measures_equal_the_built_text():
    rng = random.Random(2)
    parts = ["<p>", "</p>", "<h1>", "</h1>", "<b>", "</b>", "</i>", " ", "\n", "x", " y\u3000", "&nbsp;", "<br>", "<pre>", "<script>s</script>"]
    for _ in range(500):
        html = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        blocks = [b.strip() for b in parse_blocks(html)]
        assert measure_blocks(html) == (len(blocks), blocks.count(""), len("".join(b + "\n" for b in blocks))), html


def test_odd_pages_take_linear_time():
    """Made-up pages that close what isn't open, nest without end, or repeat far more text than they hold."""
    start = time.process_time()
    stray = "<b>" * 100_000 + "</i>" * 100_000
    assert parse_blocks(stray) == [] and parse_links(stray + "<a href=x>") == ["x"]
    assert parse_blocks("<p>" + "<b>x" * 100_000, nested=False) == ["x" * 100_000]
    assert measure_blocks("<p>some text" * 100_000) == (100_000, 0, 9 * 100_000 * 100_001 // 2 + 100_000)
    assert time.process_time() - start < 20
