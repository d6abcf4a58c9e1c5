"""Jobs over recorded model answers, and the extraction call itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webdigest import config
from webdigest.operators import responses as R
from webdigest.operators.inbox import inbox_files
from webdigest.operators.models import FirstLineExtractor, llm_extract as call_extract
from webdigest.operators.pages import join_blocks
from webdigest.functions.html import text_blocks
from webdigest.functions.jsonvalues import parse_response
from webdigest.operators.objects import materialize
from webdigest.session import checkpoint_root, scratch_dir
from webdigest.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_responses")


def parse_model_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded answer parsed against the four-field schema, with a reason if invalid."""
    return R.parse_model_responses(_responses(spark, tables_dir))


def project_news_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid answers in the news record layout."""
    return R.project_news_record(R.parse_model_responses(_responses(spark, tables_dir)))


def validate_news(spark: SparkSession, tables_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Extracted records split by the news table's NOT NULL rule.

    Rejected records, with their reason, are written to ``reject_dir`` (a new
    folder under the checkpoint root when not given).
    """
    checked = materialize(R.validate_news(_responses(spark, tables_dir)), scratch_dir(spark, "validate-news"))
    checked.where(~F.col("valid")).write.mode("append").parquet(reject_dir or scratch_dir(spark, "news-rejects"))
    return checked


def apply_recorded_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per content hash, its latest answer as a record or a rejection."""
    return R.apply_recorded_responses(_responses(spark, tables_dir))


def response_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and pages per model and outcome."""
    return R.response_reject_report(_responses(spark, tables_dir))


def llm_extract(
    spark: SparkSession,
    tables_dir: str,
    client_factory=FirstLineExtractor,
    model: str = "offline-first-line",
    root: str = config.STORE_ROOT,
) -> DataFrame:
    """Extract title, origin, summary and transcription of every inbox page with a model.

    The page text (paragraphs and headings) is sent once per distinct content
    hash; answers are parsed like recorded ones.  ``client_factory`` builds
    the model client on each executor; the default is an offline extractor.
    """
    files = inbox_files(read_table(spark, tables_dir, "landed_files"), root)
    pages = files.groupBy("content_hash").agg(F.any_value("content").alias("content"))
    texts = pages.select("content_hash", join_blocks(text_blocks(F.col("content"))).alias("text"))
    # Calls are side effects: make them once and keep the answers.
    checkpoint_root(spark)
    answers = call_extract(texts, client_factory, model).checkpoint(eager=True)
    out = answers.select("content_hash", "model", "error", parse_response(F.col("response_text")).alias("p"))
    return out.select(
        "content_hash",
        "model",
        F.col("p.valid").alias("valid"),
        F.col("p.reason").alias("reason"),
        *[F.col(f"p.{k}").alias(v) for k, v in R.RECORD_COLUMNS.items()],
    )


# SQL stating the expected result (DuckDB, tables as views) for the jobs above.
_CLASSIFY = """
    CASE WHEN response_text IS NULL THEN 'call_failed'
         WHEN NOT json_valid(response_text) THEN 'bad_json'
         WHEN json_type(response_text) <> 'OBJECT' THEN 'not_object'
         WHEN NOT (json_exists(response_text, '$.title') AND json_exists(response_text, '$.news_origin')
                   AND json_exists(response_text, '$.resume') AND json_exists(response_text, '$.transcription'))
              THEN 'missing_field'
         WHEN NOT (json_type(response_text, '$.title') = 'VARCHAR'
                   AND json_type(response_text, '$.news_origin') = 'VARCHAR'
                   AND json_type(response_text, '$.resume') = 'VARCHAR'
                   AND json_type(response_text, '$.transcription') = 'VARCHAR')
              THEN 'not_string'
    END
"""

PARSED_RESPONSES_SQL = f"""
WITH c AS (SELECT *, {_CLASSIFY} AS reason FROM model_responses)
SELECT response_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.title') END AS title,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.news_origin') END AS news_origin,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.resume') END AS resume,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.transcription') END AS transcription
FROM c
"""

NEWS_RECORDS_SQL = f"""
SELECT response_id, title, news_origin AS origin, resume, transcription
FROM ({PARSED_RESPONSES_SQL}) WHERE valid
"""

LATEST_ANSWERS_SQL = f"""
WITH latest AS (
    SELECT * FROM model_responses
    QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY requested_at DESC, response_id DESC) = 1
), c AS (SELECT *, {_CLASSIFY} AS reason FROM latest)
SELECT content_hash, response_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.title') END AS title,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.news_origin') END AS origin,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.resume') END AS resume,
       CASE WHEN reason IS NULL THEN json_extract_string(response_text, '$.transcription') END AS transcription
FROM c
"""

ANSWER_OUTCOMES_SQL = f"""
SELECT model, coalesce({_CLASSIFY}, 'ok') AS outcome, count(*) AS n_attempts, count(DISTINCT content_hash) AS n_hashes
FROM model_responses GROUP BY 1, 2
"""

RECORD_NULLS_SQL = """
WITH r AS (
    SELECT response_id,
           CASE WHEN json_valid(response_text) AND json_type(response_text) = 'OBJECT' THEN response_text END AS obj
    FROM model_responses
), f AS (
    SELECT response_id,
           concat_ws(',',
               CASE WHEN coalesce(json_type(obj, '$.title'), '') <> 'VARCHAR' THEN 'title' END,
               CASE WHEN coalesce(json_type(obj, '$.news_origin'), '') <> 'VARCHAR' THEN 'origin' END,
               CASE WHEN coalesce(json_type(obj, '$.resume'), '') <> 'VARCHAR' THEN 'resume' END,
               CASE WHEN coalesce(json_type(obj, '$.transcription'), '') <> 'VARCHAR' THEN 'transcription' END
           ) AS nulls
    FROM r
)
SELECT response_id, nulls = '' AS valid, nullif(nulls, '') AS reason FROM f
"""
