"""Jobs that follow articles from the fetch log to the news table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdigest import config
from webdigest.operators import provenance as P
from webdigest.plans.inbox import _INBOX_FILE
from webdigest.plans.responses import LATEST_ANSWERS_SQL
from webdigest.sources.tables import read_table


def news_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web pages each news record came from, and whether they still say the same."""
    return P.news_sources(read_table(spark, tables_dir, "news"), read_table(spark, tables_dir, "web_pages"))


def lost_articles(spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT) -> DataFrame:
    """Fetched articles that never became news, with the step at which they stopped."""
    tables = [read_table(spark, tables_dir, name) for name in ("web_pages", "landed_files", "model_responses", "news")]
    return P.lost_articles(*tables, root)


# SQL stating the expected result (DuckDB, tables as views) for the jobs above.
NEWS_SOURCES_SQL = """
WITH served AS (
    SELECT url, sha256(body) AS content_hash, min(fetched_at) AS first_fetched_at
    FROM web_pages WHERE body IS NOT NULL GROUP BY 1, 2
), latest AS (
    SELECT url, http_status, sha256(body) AS latest_hash FROM web_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT id, url, first_fetched_at, http_status AS latest_status, coalesce(latest_hash = content_hash, false) AS unchanged
FROM news JOIN served USING (content_hash) JOIN latest USING (url)
"""

LOST_ARTICLES_SQL = f"""
WITH articles AS (
    SELECT sha256(body) AS content_hash, min(url) AS url FROM web_pages
    WHERE body IS NOT NULL AND http_status BETWEEN 200 AND 299 AND contains(url, 'noticia') GROUP BY 1
), landed AS (
    SELECT DISTINCT sha256(content) AS content_hash FROM landed_files
    WHERE ({_INBOX_FILE}) OR starts_with(path, 's3a://newsroom-lake/processed/')
), answers AS ({LATEST_ANSWERS_SQL})
SELECT a.content_hash, a.url,
       CASE WHEN l.content_hash IS NULL THEN 'not_landed'
            WHEN r.content_hash IS NULL THEN 'no_answer'
            WHEN NOT r.valid THEN 'rejected'
            ELSE 'not_loaded' END AS stopped_at
FROM articles a LEFT JOIN landed l USING (content_hash) LEFT JOIN answers r USING (content_hash)
WHERE a.content_hash NOT IN (SELECT content_hash FROM news WHERE content_hash IS NOT NULL)
"""
