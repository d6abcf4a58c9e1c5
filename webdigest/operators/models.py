"""Language-model calls as partition-wise Spark operators.

A *client factory* is a picklable, zero-argument callable that returns a
client object; it is called once per partition on the executor, so a client
(and its connection pool) is reused for every row of the partition instead of
being built per row.  Clients implement:

* ``extract(instruction: str, text: str, fields: list[str]) -> str`` — the raw
  answer text, expected to be a JSON object with string ``fields``;
* ``generate(prompt: str) -> str`` — free text.

Calls are side effects, so results should be written once and read back, not
recomputed: callers persist the returned DataFrame before using it twice.
Each task has several calls in flight, made from threads, so a client must
allow that.  An answer is saved in a journal as soon as it arrives, and a task
that runs again takes it from there instead of asking again.

Two offline clients are included for dry runs without a model service: an
extractor that takes the title from the first line, and a writer that lays
out the newest stories of a digest prompt as Markdown.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.functions.jsonvalues import RESPONSE_FIELDS, parse_response
from webdigest.session import scratch_dir
from webdigest.sources.fs import read_text, write_text

# The extraction instruction sent before the page text.
EXTRACT_INSTRUCTION = (
    "Read the news page text that follows and return one JSON object with four string fields: "
    "title (the headline), news_origin (the outlet that published it), resume (a short summary) and "
    "transcription (the full article text). Use an empty string for anything the page does not contain."
)

EXTRACT_SCHEMA = "content_hash string, model string, response_text string, error string"
# Tasks that call the model at the same time, if the cluster has the cores, and calls in flight in each.
CONCURRENT_TASKS, CALLS_PER_TASK = 32, 8
# Characters of a text that are hashed at once.
_PIECE = 1 << 20


def _with_retries(call: Callable[[], str], attempts: int, backoff: float) -> tuple[str | None, str | None]:
    last = None
    for i in range(attempts):
        try:
            return call(), None
        except Exception as exc:  # the error is the row's result, not a task failure
            last = f"{type(exc).__name__}: {exc}"
            if i + 1 < attempts:
                time.sleep(backoff * (2**i))
    return None, last


def _entry_name(subject: str, text: str) -> str:
    """The SHA-256 of both as a JSON array, made piece by piece: a prompt may be long."""
    digest = hashlib.sha256(f"[{json.dumps(subject)}, \"".encode())
    for at in range(0, len(text), _PIECE):
        digest.update(json.dumps(text[at : at + _PIECE])[1:-1].encode())
    digest.update(b'"]')
    return digest.hexdigest()


def _answers(
    ask: Callable[[str], str], asked: Sequence[str], journal: str, subject: str, in_flight: int, attempts: int, backoff: float,
    pages: Sequence[str] | None = None,
) -> list[tuple[str | None, str | None]]:
    """``(answer, error)`` for each text, in order; answers in the journal are not asked for again.

    ``subject`` is whatever else decides an answer, such as model and instruction.
    Texts of different ``pages`` are asked about apart, even if they are equal.
    """

    def one(text: str, page: str | None) -> tuple[str | None, str | None]:
        name = _entry_name(subject if page is None else f"{subject}\n{page}", text)
        entry = f"{journal}/{name[:2]}/{name}"
        saved = read_text(entry)
        if saved is not None:
            return saved, None
        answer, error = _with_retries(lambda: ask(text), attempts, backoff)
        if answer is not None:
            write_text(entry, answer)
        return answer, error

    with ThreadPoolExecutor(in_flight) as pool:
        return list(pool.map(one, asked, [None] * len(asked) if pages is None else pages))


def llm_extract(
    pages: DataFrame,
    client_factory: Callable[[], object],
    model: str,
    instruction: str = EXTRACT_INSTRUCTION,
    num_tasks: int = CONCURRENT_TASKS,
    attempts: int = 3,
    backoff: float = 1.0,
    in_flight: int = CALLS_PER_TASK,
    journal: str | None = None,
) -> DataFrame:
    """Send each ``(content_hash, text)`` row to the model: ``content_hash, model, response_text, error``.

    Empty texts are sent too.  Name a ``journal`` folder to go on where a run
    broke off; else each job has its own.  Parse the answers with
    :func:`webdigest.operators.responses.apply_recorded_responses` after
    saving them, exactly like recorded attempts.
    """
    fields = list(RESPONSE_FIELDS)
    journal = journal or scratch_dir(pages.sparkSession, "journal")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            texts = ["" if text is None else text for text in pdf["text"]]
            ask = lambda text: client.extract(instruction, text, fields)
            found = _answers(ask, texts, journal, f"{model}\n{instruction}", in_flight, attempts, backoff, pdf["content_hash"])
            yield pd.DataFrame(
                {"content_hash": pdf["content_hash"], "model": model, "response_text": [a for a, _ in found], "error": [e for _, e in found]}
            )

    rows = pages.select("content_hash", "text").repartition(num_tasks)
    return rows.mapInPandas(run, EXTRACT_SCHEMA)


def llm_generate(
    prompts: DataFrame,
    client_factory: Callable[[], object],
    num_tasks: int = CONCURRENT_TASKS,
    attempts: int = 3,
    backoff: float = 1.0,
    in_flight: int = CALLS_PER_TASK,
    journal: str | None = None,
) -> DataFrame:
    """Complete one ``prompt`` per ``key``: ``key, text, error`` (text null when the call failed).

    Name a ``journal`` folder to go on where a run broke off; else each job has its own.
    """
    journal = journal or scratch_dir(prompts.sparkSession, "journal")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            found = _answers(client.generate, pdf["prompt"].tolist(), journal, "", in_flight, attempts, backoff)
            yield pd.DataFrame({"key": pdf["key"], "text": [a for a, _ in found], "error": [e for _, e in found]})

    rows = prompts.select("key", "prompt").repartition(num_tasks)
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, text string, error string")


class FirstLineExtractor:
    """Offline extractor: title is the first non-blank line, summary the line after it."""

    def __init__(self, origin: str = "unknown"):
        self.origin = origin

    def extract(self, instruction: str, text: str, fields: list[str]) -> str:
        lines = [ln.strip() for ln in text.splitlines() if ln.strip()]
        record = {
            "title": lines[0] if lines else "",
            "news_origin": self.origin,
            "resume": lines[1] if len(lines) > 1 else "",
            "transcription": text,
        }
        return json.dumps({k: record.get(k, "") for k in fields}, ensure_ascii=False)

    def generate(self, prompt: str) -> str:
        return MarkdownDigestWriter().generate(prompt)


_STORY_COUNT = re.compile(r"\b(\d+)\b")
_ARRAY_START, _BETWEEN_ITEMS = re.compile(r"\s*\[\s*"), re.compile(r"[\s,]*")


def _first_items(text: str, at: int, n: int) -> list:
    """The first ``n`` values of the JSON array that starts at ``at``; what follows them is not decoded."""
    decoder, items = json.JSONDecoder(), []
    at = _ARRAY_START.match(text, at).end()
    while len(items) < n and text[at] != "]":
        item, at = decoder.raw_decode(text, at)
        items.append(item)
        at = _BETWEEN_ITEMS.match(text, at).end()
    return items


class MarkdownDigestWriter:
    """Offline writer: the newest stories of a digest prompt laid out as Markdown.

    It takes the story count from the first number in the instructions and the
    items from the ``<News>`` block, in the order given (newest first).
    """

    def __init__(self, default_stories: int = 7):
        self.default_stories = default_stories

    def generate(self, prompt: str) -> str:
        start, end = prompt.rfind("<News>"), prompt.rfind("</News>")
        has_news = 0 <= start < end
        head = prompt[:start] if has_news else prompt
        count = _STORY_COUNT.search(head)
        n = int(count.group(1)) if count else self.default_stories
        chosen = _first_items(prompt, start + len("<News>"), n) if has_news else []
        if "JSON array of ids" in head:
            return json.dumps([it.get("id") for it in chosen])
        if not chosen:
            return ""
        header = "## " + " / ".join(str(it.get("title", "")).strip() for it in chosen)
        parts = [header]
        for it in chosen:
            parts.append(
                f"**{str(it.get('title', '')).strip()}**\n\n{str(it.get('description', '')).strip()}\n\n"
                f"<small>{str(it.get('origin', '')).strip().lower()}</small>"
            )
        return "\n\n---\n\n".join(parts)

    def extract(self, instruction: str, text: str, fields: list[str]) -> str:
        return FirstLineExtractor().extract(instruction, text, fields)


def record_answers(
    pages: DataFrame,
    responses: DataFrame | None,
    responses_path: str,
    client_factory: Callable[[], object],
    model: str,
    requested_at,
    instruction: str = EXTRACT_INSTRUCTION,
    num_tasks: int = CONCURRENT_TASKS,
) -> DataFrame:
    """Ask the model only about pages it has not answered well yet, and append the answers.

    ``pages`` has ``content_hash, text``; ``responses`` is the answer table so
    far (or None).  A page is skipped once ``model`` has given a valid answer
    for it, so reruns and retries never pay for the same page twice; pages with
    only failed or invalid answers are asked about again.  New rows get ids
    above the table's and ``requested_at``; they are appended to
    ``responses_path`` in one job and returned.
    """
    from webdigest.functions.dates import instant_literal
    from webdigest.operators.objects import materialize
    from webdigest.operators.ranking import global_rank

    todo = pages.select("content_hash", "text").dropDuplicates(["content_hash"])
    top = 0
    if responses is not None:
        mine = responses.where(F.col("model") == model)
        parsed = mine.select("content_hash", parse_response(F.col("response_text")).alias("p"))
        answered = parsed.where("p.valid").select("content_hash")
        todo = todo.join(answered, "content_hash", "left_anti")
        top = responses.agg(F.max("response_id")).first()[0] or 0
    answers = llm_extract(todo, client_factory, model, instruction, num_tasks)
    # Saved before they are numbered: sorting reads them twice, and calls must not be repeated.
    answers = materialize(answers, scratch_dir(pages.sparkSession, "answers"))
    ranked = global_rank(answers, [F.col("content_hash")], "_seq")
    rows = ranked.select(
        (F.lit(top) + F.col("_seq")).cast("long").alias("response_id"),
        "content_hash",
        "model",
        instant_literal(requested_at).alias("requested_at"),
        "response_text",
        "error",
    )
    rows = materialize(rows, scratch_dir(pages.sparkSession, "numbered-answers"))
    rows.write.mode("append").parquet(responses_path)
    return rows
