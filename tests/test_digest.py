"""Edition matching, prompts and the digest jobs."""

import datetime as dt
import json

import pytest

from testkit import data_dir
from webdigest.operators import editions as E
from webdigest.operators.digest import shortlist_then_write
from webdigest.operators.models import MarkdownDigestWriter, llm_generate
from webdigest.plans import digest

TODAY = dt.date(2024, 3, 31)


def _inputs(spark):
    # Made-up editions and news for the test: reversed, open-ended, empty and overlapping ranges.
    editions = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), dt.date(2024, 1, 2), "en", 2),
            (2, dt.date(2024, 1, 2), dt.date(2024, 1, 1), None, None),
            (3, None, None, None, None),
            (4, dt.date(2024, 2, 1), dt.date(2024, 2, 2), "pt", None),
            (5, dt.date(2024, 1, 2), None, "es", 1),
        ],
        "edition_id long, start_date date, end_date date, language string, n_stories int",
    )
    t = dt.datetime
    news = spark.createDataFrame(
        [
            (1, "a", "o", "r", "x", t(2024, 1, 1, 0, 0, 0), None),
            (2, "b", "o", "", "x", t(2024, 1, 2, 23, 59, 59), None),
            (3, "c", "o", "r", "x", t(2024, 1, 2, 23, 59, 59, 500000), None),
            (4, "d", "o", "r", "x", t(2024, 3, 30, 12, 0, 0), None),
            (5, "e", "o", "r", "x", None, None),
            (6, "f", "o", "r", "x", t(2024, 1, 2, 23, 59, 59), None),
        ],
        "id long, title string, origin string, resume string, transcription string, collected_at timestamp_ntz, content_hash string",
    )
    return editions, news


def test_items_and_counts(spark):
    editions, news = _inputs(spark)
    items = sorted((r.edition_id, r.id, r.rank) for r in E.edition_items(editions, news, TODAY).collect())
    # Row 3 is half a second after edition 1's end bound, but inside edition 5 (open end).
    assert items == [(1, 1, 3), (1, 2, 2), (1, 6, 1), (3, 4, 1), (5, 2, 4), (5, 3, 2), (5, 4, 1), (5, 6, 3)]
    counts = {r.edition_id: r.n_items for r in E.edition_item_counts(editions, news, TODAY).collect()}
    assert counts == {1: 3, 2: 0, 3: 1, 4: 0, 5: 4}


def test_prompt_holds_items_as_json(spark):
    editions, news = _inputs(spark)
    prompts = {r.edition_id: r for r in E.build_digest_prompt(editions, news, TODAY).collect()}
    assert set(prompts) == {1, 3, 5}
    one = prompts[1]
    assert (one.language, one.n_stories, one.n_items) == ("en", 2, 3)
    items = json.loads(one.items_json)
    assert [i["id"] for i in items] == [6, 2, 1]
    assert items[1] == {"id": 2, "title": "b", "origin": "o", "description": "", "transcription": "x",
                        "date": "2024-01-02T23:59:59"}
    assert one.items_json in one.prompt and "2 most relevant" in one.prompt
    assert prompts[3].language == "pt" and prompts[3].n_stories == 7


def test_generate_and_newsletter(spark):
    editions, news = _inputs(spark)
    prompts = E.build_digest_prompt(editions, news, TODAY)
    out = {r.key: r for r in llm_generate(prompts.selectExpr("edition_id AS key", "prompt"), MarkdownDigestWriter).collect()}
    assert out[1].error is None and out[1].text.startswith("## f / b")


def test_shortlist_chunks(spark):
    editions, news = _inputs(spark)
    got = {r.edition_id: r for r in shortlist_then_write(editions, news, TODAY, 150, MarkdownDigestWriter).collect()}
    assert set(got) == {1, 5}
    assert got[1].n_chunks >= 2 and got[1].markdown.startswith("## ")
    assert set(got[5].shortlist) <= {2, 3, 4, 6}


def test_newsletter_on_tables(spark):
    rows = digest.newsletter(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 36
    assert all((r.markdown is None) == (r.n_items == 0) for r in rows)


def counting_model():
    """Makes a made-up model that answers with the number of items it was given."""

    class CountingPrompts:
        def generate(self, prompt):
            import json

            return str(len(json.loads(prompt.rsplit("<News>", 1)[1].split("</News>")[0])))

    return CountingPrompts


def failing_model(answer):
    """Makes a made-up model whose answers to shortlist prompts can't be used; without ``answer`` the calls fail."""

    class FailingShortlists(MarkdownDigestWriter):
        def generate(self, prompt):
            if "JSON array of ids" not in prompt:
                return super().generate(prompt)
            if answer is None:
                raise OSError("no answer")
            return answer

    return FailingShortlists


def test_newsletter_has_one_prompt_with_all_items(spark):
    from webdigest.operators.digest import write_newsletters

    editions, _ = _inputs(spark)
    # Made-up news of two million characters in all.
    news = spark.createDataFrame(
        [(i, "t", "o", "r", "x" * 10_000, dt.datetime(2024, 1, 1, 1), None) for i in range(200)],
        "id long, title string, origin string, resume string, transcription string, collected_at timestamp_ntz, content_hash string",
    )
    rows = {r.edition_id: r for r in write_newsletters(editions, news, TODAY, counting_model()).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert (rows[1].n_items, rows[1].markdown) == (200, "200")
    assert rows[2].n_items == 0 and rows[2].markdown is None and rows[2].error is None


@pytest.mark.parametrize("answer, error", [
    ("[]", "name none"), ("[987654]", "name none"),
    (None, "OSError: no answer"), ("no JSON", "not an array of ids"),
])
def test_failed_shortlists_are_reported(spark, answer, error):
    editions, news = _inputs(spark)
    rows = {r.edition_id: r for r in shortlist_then_write(editions, news, TODAY, 150, failing_model(answer)).collect()}
    assert set(rows) == {1, 5}
    assert all(r.markdown is None and error in r.error for r in rows.values())


def test_shortlist_repeats_until_the_edition_fits(spark):
    # Made-up edition of twelve same-sized items asking for one story; a budget
    # of about three items needs two shortlist rounds.
    editions = spark.createDataFrame(
        [(9, dt.date(2024, 1, 1), dt.date(2024, 1, 1), "en", 1)],
        "edition_id long, start_date date, end_date date, language string, n_stories int",
    )
    news = spark.createDataFrame(
        [(10 + i, "t", "o", "r", "x", dt.datetime(2024, 1, 1, 1, i), None) for i in range(12)],
        "id long, title string, origin string, resume string, transcription string, collected_at timestamp_ntz, content_hash string",
    )
    got = shortlist_then_write(editions, news, TODAY, 300, MarkdownDigestWriter).collect()
    assert len(got) == 1 and got[0].n_items == 12 and got[0].n_chunks == 4
    assert len(got[0].shortlist) == 2
    assert got[0].markdown.count("---") == 1


def test_long_editions_cover_few_spans(spark):
    from webdigest.operators.editions import day_bounds, edition_news, edition_spans

    schema = "edition_id long, start_date date, end_date date, language string, n_stories int"
    editions = spark.createDataFrame(
        [(1, dt.date(1, 1, 1), dt.date(9998, 12, 31), None, None), (2, dt.date(2024, 1, 1), dt.date(2024, 1, 3), None, None),
         (3, dt.date(2024, 1, 3), dt.date(2024, 1, 3), None, None)],
        schema,
    )
    _, news = _inputs(spark)
    covered, days = edition_spans(day_bounds(editions, TODAY), news.selectExpr("to_date(collected_at) as day").where("day is not null"))
    assert covered.count() == 4 + 2 + 1 and days.count() == 3
    found = {(r.edition_id, r.id) for r in edition_news(editions, news, TODAY).collect()}
    assert found == {(1, i) for i in (1, 2, 3, 4, 6)} | {(2, i) for i in (1, 2, 3, 6)}
