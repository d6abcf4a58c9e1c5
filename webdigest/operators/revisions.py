"""What publishers changed in their articles after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.functions.html import text_blocks
from webdigest.functions.text import strip_ws
from webdigest.operators.pages import ARTICLE_PATTERN, article_bodies
from webdigest.operators.ranking import rank_within
from webdigest.session import spread


def article_revisions(pages: DataFrame, pattern: str = ARTICLE_PATTERN) -> DataFrame:
    """``page_id, block, previous_page_id, url, change``: text that an article gained or lost since its fetch before.

    ``change`` is how many times more often the later fetch holds the block;
    negative numbers are removed text.  Only successful fetches count, and
    blocks that merely moved don't.  Each body is parsed once, though it is
    compared with the fetch before it and the one after it.
    """
    fetches = article_bodies(pages, pattern).where(F.col("http_status").between(200, 299))
    order = [F.col("fetched_at"), F.col("page_id")]
    numbered = rank_within(fetches.select("url", "page_id", "fetched_at"), ["url"], order, "turn").select("url", "page_id", "turn")
    earlier = numbered.select("url", F.col("page_id").alias("previous_page_id"), (F.col("turn") + 1).alias("turn"))
    pairs = numbered.join(earlier, ["url", "turn"]).select("page_id", "previous_page_id", "url")

    # Each page's part in its comparisons: its blocks add to its own and are taken from the next fetch's.
    parts = pairs.select(F.col("page_id").alias("parsed"), "page_id", F.lit(1).alias("sign")).unionByName(
        pairs.select(F.col("previous_page_id").alias("parsed"), "page_id", F.lit(-1).alias("sign"))
    )
    compared = fetches.select(F.col("page_id").alias("parsed"), "body").join(parts.select("parsed").distinct(), "parsed", "left_semi")
    blocks = spread(compared).select("parsed", F.explode(text_blocks(F.col("body"), nested=False)).alias("block"))
    counts = blocks.select("parsed", strip_ws(F.col("block")).alias("block")).where("block <> ''").groupBy("parsed", "block").count()
    changes = counts.join(parts, "parsed").groupBy("page_id", "block").agg(F.sum(F.col("sign") * F.col("count")).cast("int").alias("change"))
    return changes.where("change <> 0").join(pairs, "page_id").select("page_id", "block", "previous_page_id", "url", "change")
