"""Live page fetches as a partition-wise Spark operator.

``fetch_urls`` takes a DataFrame of URLs and a *fetcher factory* (a picklable
zero-argument callable, called once per task on the executor) whose client
implements ``get(url, timeout) -> (status, content_type, body)``, the body as
bytes or text, and raises on a transport failure.  Rows are hash-partitioned by host and each task fetches
one host's URLs one after another with a pause between requests, so a site is
never hit by two tasks at once; different hosts run in parallel.  A host with
a large share of the URLs stays in one task on purpose: politeness caps its
rate whatever the cluster size.  Each failure in a row doubles the host's pause.

The output has the fetch log's shape (``url, host, fetched_at, http_status,
content_type, body, fetch_error``), so it can be appended to the log and
crawled like the snapshot.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.session import default_parallelism

FETCH_SCHEMA = (
    "url string, host string, fetched_at timestamp, http_status int, content_type string, body string, fetch_error string"
)


# A host's pause doubles this many times at most.
MOST_DOUBLINGS = 4

# A task hands its answers on when their bodies have so many characters together, or there are so many of them.
CHARS_HELD = 4_000_000
ANSWERS_HELD = 1_000

_CHARSET = re.compile(r"charset\s*=[\s\"']*([^\s\"';,]+)", re.IGNORECASE)


def decoded(body: bytes | None, content_type: str | None) -> str:
    """The text of a response by the charset that its content type names.

    A text type without one is ISO-8859-1, HTTP's old default; anything else,
    and an unknown charset, is UTF-8.  Bytes that don't fit become U+FFFD.
    """
    named = _CHARSET.search(content_type or "")
    charset = named[1] if named else "iso-8859-1" if "text" in (content_type or "") else "utf-8"
    try:
        return (body or b"").decode(charset, "replace")
    except (LookupError, ValueError):
        return (body or b"").decode("utf-8", "replace")


class UrllibFetcher:
    """Standard-library HTTP client that follows redirects."""

    def __init__(self, user_agent: str = "webdigest-crawler"):
        self.user_agent = user_agent

    def get(self, url: str, timeout: float):
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.headers.get("Content-Type"), response.read()
        except urllib.error.HTTPError as err:
            return err.code, err.headers.get("Content-Type"), err.read()


def failing_hosts(log: DataFrame) -> DataFrame:
    """``host, failures, last_at``: failures in a row since the last answer, for hosts whose latest fetch failed."""
    answered = log.where(F.col("http_status").isNotNull()).groupBy("host").agg(F.max("fetched_at").alias("answered_at"))
    since = log.join(answered, "host", "left").where("answered_at IS NULL OR fetched_at > answered_at")
    return since.groupBy("host").agg(F.count("*").alias("failures"), F.max("fetched_at").alias("last_at"))


def fetch_urls(
    urls: DataFrame,
    fetcher_factory: Callable[[], object] = UrllibFetcher,
    num_tasks: int | None = None,
    pause_seconds: float = 1.0,
    timeout_seconds: float = 30.0,
    log: DataFrame | None = None,
) -> DataFrame:
    """Fetch each distinct ``url``: one fetch-log row per URL, errors recorded, never raised.

    By the ``log`` of earlier fetches, hosts that failed of late are left alone for longer.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = fetcher_factory()
        next_at: dict[str, float] = {}
        failures: dict[str, int] = {}

        def pause(host: str) -> float:
            return pause_seconds * 2 ** min(failures[host], MOST_DOUBLINGS)

        def answers(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(
                rows, columns=["url", "host", "fetched_at", "http_status", "content_type", "body", "fetch_error"]
            )
            out["http_status"] = out["http_status"].astype("Int32")
            return out

        rows, held = [], 0
        for pdf in batches:
            for url, host, failed, idle in zip(pdf["url"], pdf["host"], pdf["failures"], pdf["idle"]):
                if host not in failures:
                    failures[host] = int(failed)
                    next_at[host] = time.monotonic() + (pause(host) - idle if failed else 0)
                wait = next_at[host] - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                fetched_at = dt.datetime.now(dt.timezone.utc)
                try:
                    status, content_type, body = client.get(url, timeout_seconds)
                    body = body if isinstance(body, str) else decoded(body, content_type)
                    error = None
                except Exception as exc:  # a transport failure is the row's result
                    status, content_type, body, error = None, None, None, f"{type(exc).__name__}: {exc}"
                failures[host] = failures[host] + 1 if error else 0
                next_at[host] = time.monotonic() + pause(host)
                rows.append((url, host, fetched_at, status, content_type, body, error))
                held += len(body or "")
                if held >= CHARS_HELD or len(rows) >= ANSWERS_HELD:
                    yield answers(rows)
                    rows, held = [], 0
        if rows:
            yield answers(rows)

    n = num_tasks or default_parallelism(urls.sparkSession)
    targets = urls.select("url").distinct().withColumn("host", F.try_parse_url(F.col("url"), F.lit("HOST")))
    if log is None:
        targets = targets.withColumn("failures", F.lit(0)).withColumn("idle", F.lit(0.0))
    else:
        idle = F.unix_micros(F.current_timestamp()) - F.unix_micros("last_at")
        targets = targets.join(failing_hosts(log), "host", "left").select(
            "url", "host", F.coalesce("failures", F.lit(0)).alias("failures"), F.coalesce(idle / 1e6, F.lit(0.0)).alias("idle")
        )
    # Dealt by a hash of the host: after the join by host, Spark would leave out a repartition by the same column, and
    # then merge all hosts into few tasks or split one host among several.
    # Within a task, one host's URLs come together so its pauses are not spread thin.
    ordered = targets.repartition(n, F.xxhash64("host")).sortWithinPartitions("host", "url")
    return ordered.mapInPandas(run, FETCH_SCHEMA)
