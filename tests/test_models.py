"""Model calls: several in flight in a task, and none repeated that was answered."""

import time

import pytest

from webdigest.operators.models import llm_extract, llm_generate


def slow_model(folder, fail_on=None):
    """A made-up model that takes a moment, notes each call in a folder, and may fail on one prompt."""

    class Slow:
        def generate(self, prompt):
            import os
            import time
            import uuid

            open(os.path.join(folder, uuid.uuid4().hex), "w").close()
            if prompt == fail_on:
                raise OSError("busy")
            time.sleep(1)
            return prompt.upper()

        def extract(self, instruction, text, fields):
            return self.generate(text)

    return Slow


@pytest.fixture
def calls(tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    return folder


def test_calls_of_a_task_overlap(spark, tmp_path, calls):
    prompts = spark.createDataFrame([(i, f"p{i}") for i in range(10)], "key long, prompt string").coalesce(1)
    llm_generate(prompts, slow_model(str(calls)), num_tasks=1, in_flight=10).collect()  # starts the workers
    start = time.monotonic()
    rows = llm_generate(prompts, slow_model(str(calls)), num_tasks=1, in_flight=10).collect()
    assert time.monotonic() - start < 8
    assert {(r.key, r.text, r.error) for r in rows} == {(i, f"P{i}", None) for i in range(10)}


def test_answered_calls_are_not_repeated(spark, tmp_path, calls):
    pages = spark.createDataFrame([(str(i), f"t{i}") for i in range(6)], "content_hash string, text string")
    journal = str(tmp_path / "journal")

    def run(fail_on):
        found = llm_extract(pages, slow_model(str(calls), fail_on), "m", num_tasks=2, attempts=1, journal=journal).collect()
        return {r.content_hash: (r.response_text, r.error) for r in found}

    first = run("t3")
    assert first["3"] == (None, "OSError: busy") and first["1"] == ("T1", None)
    assert len(list(calls.iterdir())) == 6
    # As after a stop: only the failed call is made again.
    assert run(None) == {str(i): (f"T{i}", None) for i in range(6)}
    assert len(list(calls.iterdir())) == 7


def test_journal_entries_keep_their_names(monkeypatch):
    import hashlib
    import json

    from webdigest.operators import models

    monkeypatch.setattr(models, "_PIECE", 3)
    for text in ("", "á\n\U0001f600\"x\\ \ud800 end", "abc"):
        assert models._entry_name('m\n"i"', text) == hashlib.sha256(json.dumps(['m\n"i"', text]).encode()).hexdigest()


def test_long_prompt_is_not_copied(tmp_path):
    import json
    import tracemalloc

    from webdigest.operators.models import MarkdownDigestWriter, _answers

    # Made-up stories.
    story = json.dumps({"id": 1, "title": "Título \U0001f600", "description": "á [x], " * 100, "origin": "o"}, ensure_ascii=False)
    prompt = "Pick 2 stories\n\n<News>\n[" + ",".join([story] * 20_000) + "]\n</News>"
    tracemalloc.start()
    ((text, error),) = _answers(MarkdownDigestWriter().generate, [prompt], str(tmp_path), "", 1, 1, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert error is None and text.startswith("## Título \U0001f600 / Título \U0001f600\n") and text.count("<small>") == 2
    assert peak < len(prompt)


@pytest.mark.parametrize("news, titles", [("[]", ""), (' [ {"title": "a"} , {"title": "b"} ] ', "## a / b"), ('[{"title": "a"}]', "## a")])
def test_digest_of_few_stories(news, titles):
    from webdigest.operators.models import MarkdownDigestWriter

    assert MarkdownDigestWriter().generate(f"Pick 2 stories <News>{news}</News>").split("\n")[0] == titles


def test_tasks_write_one_file_at_once(tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from webdigest.sources.fs import read_text, write_text

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda _: write_text(str(tmp_path / "answer"), "x" * 1000), range(2000)))
    assert read_text(str(tmp_path / "answer")) == "x" * 1000 and len(list(tmp_path.iterdir())) == 1
