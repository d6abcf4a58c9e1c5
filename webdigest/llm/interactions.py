"""How document filters overlap: what each removes alone, after the others, and in every order.

Texts are looked up in a counting Bloom sketch first.  A text whose counters
don't reach two is unique for certain and stays where it is; only possible
repeats are shuffled to find the smallest id of each text.  Every document
then becomes one mask of failed filters, and all figures are sums over the
counts of those masks.
"""

from __future__ import annotations

import itertools
import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A filter fails a document when its condition holds; ``words`` are the text's.
CONDITIONS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 2 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
# The filter that fails texts which a smaller id has too.
REPEATED = "E"

# Counters in a page of the sketch, and counters for each text while the sketch has room for them.
PAGE, PER_TEXT = 1 << 15, 16


def _page(pages: int) -> Column:
    return F.pmod(F.shiftright("hashed", 32), F.lit(pages))


def _places() -> list[Column]:
    """A text's two counters within its page."""
    return [F.shiftright("hashed", shift).bitwiseAND(F.lit(PAGE - 1)) for shift in (0, 15)]


def repeat_sketch(hashes: DataFrame, pages: int) -> DataFrame:
    """``page, bits`` (4 KB): which counters the texts with these ``hashed`` values raise to two or more.

    Counters are added up within each task before they are merged, so a text
    that a third of all rows share is one number by then.
    """
    raised = hashes.select(_page(pages).alias("page"), F.explode(F.array(*_places())).alias("place"))
    often = raised.groupBy("page", "place").count().where("count >= 2")
    return often.groupBy("page").agg(F.bitmap_construct_agg("place").alias("bits"))


def mark_possible_repeats(docs: DataFrame, most_pages: int = 1 << 13) -> DataFrame:
    """``docs`` with ``maybe``: false only if no other row has the same ``hashed``.

    The sketch is broadcast.  It grows with the rows up to ``most_pages`` of
    4 KB each (32 MB); more texts than that has room for are told apart less
    and less, so more of them are looked at in full, with the same result.
    """
    pages = min(most_pages, math.ceil(docs.count() * PER_TEXT / PAGE) or 1)
    sketch = F.broadcast(repeat_sketch(docs.select("hashed"), pages))

    def reaches_two(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1

    first, second = map(reaches_two, _places())
    looked_up = docs.withColumn("page", _page(pages)).join(sketch, "page", "left")
    return looked_up.withColumn("maybe", F.col("bits").isNotNull() & first & second).drop("page", "bits")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` for each document: bit 0 of ``mask`` is filter A, bit 4 is E.

    ``docs`` has ``doc_id, source, text``, ``labels`` has ``doc_id, quality,
    toxic``.  Null texts and sources count as empty.  A document without an id
    has no label and no smaller id.  One with several labels is good or toxic
    if any of them says so.
    """
    named = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marked = mark_possible_repeats(named.withColumn("hashed", F.xxhash64("text")))

    firsts = marked.where("maybe").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    # An id is first for one text as a rule; for several if it was given to several.
    firsts = firsts.select("doc_id", F.xxhash64("text").alias("first")).groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))
    labelled = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))

    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(CONDITIONS.values())]
    masks = marked.withColumn("words", words).select("doc_id", "part", "hashed", "maybe", sum(bits, F.lit(0)).alias("mask"))

    flagged = masks.join(firsts, "doc_id", "left").join(labelled, "doc_id", "left")
    is_first = F.coalesce(F.array_contains("firsts", F.col("hashed")), F.lit(False))
    repeated = F.col("maybe") & F.col("doc_id").isNotNull() & ~is_first
    return flagged.select(
        "part",
        (F.col("mask") + F.when(repeated, 1 << len(CONDITIONS)).otherwise(0)).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order of the filters, one row per part, order and step.

    ``kept`` documents pass all filters up to this step and ``removed`` ones
    fail here first; ``redundant`` ones fail here but were gone before,
    ``unique_fails`` fail this filter alone.  ``good_lost`` and ``toxic_lost``
    are the removed ones with that label.  ``shapley`` is what the filter
    removes in all orders together.  Parts are the sources.  No documents give
    no rows.
    """
    letters = [*CONDITIONS, REPEATED]
    orders = list(itertools.permutations(range(len(letters))))
    steps = [
        {"filter_order": "".join(letters[i] for i in order), "step": at + 1, "own": 1 << i, "before": sum(1 << j for j in order[:at])}
        for order in orders
        for at, i in enumerate(order)
    ]
    counts = failed_filters(docs, labels).groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    each = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    applied = counts.select("*", F.inline(each))

    def total(condition: str, amount: str = "n") -> Column:
        return F.sum(F.expr(f"if({condition}, {amount}, 0)")).cast("long")

    return applied.groupBy("part", "filter_order", "step").agg(
        total("mask & (before | own) = 0").alias("kept"),
        total("mask & before = 0 and mask & own <> 0").alias("removed"),
        total("mask & before <> 0 and mask & own <> 0").alias("redundant"),
        total("mask = own").alias("unique_fails"),
        total("mask & before = 0 and mask & own <> 0 and good").alias("good_lost"),
        total("mask & before = 0 and mask & own <> 0 and toxic").alias("toxic_lost"),
        # Each of the filters that a document fails comes first in an equal share of the orders.
        total("mask & own <> 0", f"n * {len(orders)} div bit_count(mask)").alias("shapley"),
    )
