"""The filter audit against a plain run of every order, on made-up documents."""

import collections
import itertools
import re

import pytest

from webdigest.llm import interactions

DOCS = "doc_id bigint, text string, source string, mask int, hashed string"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up():
    long = " ".join(f"word{i}" for i in range(220))
    texts = [
        long, long, "short one", "short one", "short one", None, "", "a a a a a", "a a a a a $", "LOUD $ text", long + " #1", long.upper(),
        long.upper(), " \n\t ", "a\x0bb\x0cc d", long * 40, long * 40, "& | *", "short one",
    ]
    docs = [(i * 3 % 20, t, [None, "", "a", "b"][i % 4], 1, "x") for i, t in enumerate(texts)]
    # Rows without an id, a repeated row, and one id on two texts.
    docs += [(None, "short one", "a", 1, "x"), (None, None, "b", 1, "x"), docs[3], (docs[4][0], long, "b", 1, "x")]
    labels = [(0, 1, 0), (3, 0, 1), (6, 1, 1), (6, 0, None), (9, None, None), (None, 1, 1), (12, 1, 0), (99, 1, 1)]
    return docs, labels


def run_every_order(docs, labels):
    first, marks = {}, collections.defaultdict(lambda: (False, False))
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, quality, toxic in labels:
        if i is not None:
            marks[i] = (marks[i][0] or quality == 1, marks[i][1] or toxic == 1)
    out, shapley = collections.defaultdict(lambda: [0] * 6), collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for i, text, source, *_ in docs:
            text, part = text or "", source or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            fails = {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": i is not None and first[text] < i,
            }
            good, toxic = marks[i]
            gone = False
            for step, letter in enumerate(order, 1):
                row = out[part, "".join(order), step]
                if fails[letter]:
                    row[2 if gone else 1] += 1
                    row[3] += sum(fails.values()) == 1
                    if not gone:
                        row[4] += good
                        row[5] += toxic
                        shapley[part, letter] += 1
                    gone = True
                row[0] += not gone
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_every_order(spark):
    docs, labels = made_up()
    found = interactions.audit_filters(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    rows = found.collect()
    assert len(rows) == 3 * 120 * 5
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == run_every_order(docs, labels)


def test_no_documents(spark):
    empty = interactions.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert empty.collect() == []
    assert empty.columns[:4] == ["part", "filter_order", "step", "kept"]


@pytest.mark.parametrize("most_pages", [1, 64])
def test_sketch_never_clears_a_repeat(spark, most_pages):
    values = spark.range(60_000).selectExpr("xxhash64(id % 50000) as hashed", "id")
    marked = interactions.mark_possible_repeats(values, most_pages)
    repeated = "id < 10000 or id >= 50000"
    assert marked.where(repeated).where("not maybe").count() == 0
    # With room for all values, nearly all of the others are cleared; with a single page they are just looked at in full.
    cleared = marked.where(f"not ({repeated})").where("not maybe").count()
    assert cleared > 35_000 if most_pages == 64 else cleared >= 0
