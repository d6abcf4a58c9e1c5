"""Jobs over the object-store snapshot: inbox, archive keys, manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webdigest import config
from webdigest.operators import inbox as I
from webdigest.sources.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def archive_key(spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT) -> DataFrame:
    """Where each inbox object goes when archived."""
    return I.archive_keys(_store(spark, tables_dir), root)


def archive_manifest(spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT) -> DataFrame:
    """Inbox files whose content is already in news: the only files that may be archived."""
    return I.archive_manifest(_store(spark, tables_dir), read_table(spark, tables_dir, "news"), root)


def unloaded_inbox_files(spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT) -> DataFrame:
    """The incremental work set: inbox files not in news yet, with their model attempts."""
    return I.unloaded_inbox_files(
        _store(spark, tables_dir),
        read_table(spark, tables_dir, "news"),
        read_table(spark, tables_dir, "model_responses"),
        root,
    )


def inbox_backlog(spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT) -> DataFrame:
    """Inbox files per landing day by the outcome the next load would reach."""
    from webdigest.operators.ingest import inbox_backlog as backlog

    return backlog(
        _store(spark, tables_dir),
        read_table(spark, tables_dir, "news"),
        read_table(spark, tables_dir, "model_responses"),
        root,
    )


def scan_html_files(spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT) -> DataFrame:
    """Every HTML file waiting in the inbox, with its whole content."""
    return I.scan_html_files(_store(spark, tables_dir), root)


def list_objects(
    spark: SparkSession, tables_dir: str, root: str = config.STORE_ROOT, prefix: str = I.INBOX
) -> DataFrame:
    """All objects under a prefix at any depth, with size and modification time."""
    return I.list_objects(_store(spark, tables_dir), root, prefix)


def verify_content_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects named by a content key, checked against their content."""
    return I.verify_content_keys(_store(spark, tables_dir))


# SQL stating the expected result (DuckDB, tables as views) for the jobs above, bucket root
# 's3a://newsroom-lake'; used by the tests to check the Spark plans.
_INBOX_FILE = """
    starts_with(path, 's3a://newsroom-lake/unprocessed/')
    AND position('/' IN substr(path, 33)) = 0
    AND suffix(path, '.html')
    AND substr(path, 33, 1) NOT IN ('_', '.')
    AND size_bytes > 0
"""

ARCHIVE_KEYS_SQL = """
SELECT path, 's3a://newsroom-lake/' || replace(substr(path, 21), 'unprocessed/', 'processed/') AS archive_path
FROM landed_files
WHERE starts_with(path, 's3a://newsroom-lake/') AND contains(substr(path, 21), 'unprocessed/')
"""

ARCHIVE_MANIFEST_SQL = f"""
WITH inbox AS (SELECT path, sha256(content) AS content_hash FROM landed_files WHERE {_INBOX_FILE}),
manifest AS (
    SELECT path, content_hash,
           's3a://newsroom-lake/' || replace(substr(path, 21), 'unprocessed/', 'processed/') AS archive_path
    FROM inbox
    WHERE content_hash IN (SELECT content_hash FROM news WHERE content_hash IS NOT NULL)
)
SELECT path, content_hash, archive_path,
       EXISTS (SELECT 1 FROM landed_files l WHERE l.path = manifest.archive_path) AS target_exists
FROM manifest
"""

UNLOADED_INBOX_FILES_SQL = f"""
WITH inbox AS (SELECT path, sha256(content) AS content_hash FROM landed_files WHERE {_INBOX_FILE})
SELECT path, content_hash,
       (SELECT count(*) FROM model_responses r WHERE r.content_hash = inbox.content_hash) AS n_attempts
FROM inbox
WHERE content_hash NOT IN (SELECT content_hash FROM news WHERE content_hash IS NOT NULL)
"""

INBOX_FILES_SQL = f"SELECT path, content AS value FROM landed_files WHERE {_INBOX_FILE}"

INBOX_OBJECTS_SQL = """
SELECT path, size_bytes, modified_at FROM landed_files
WHERE starts_with(path, 's3a://newsroom-lake/unprocessed/')
"""

CONTENT_KEY_CHECK_SQL = """
WITH named AS (SELECT path, content, regexp_extract(path, '[^/]*$') AS name FROM landed_files)
SELECT path, name AS expected_key, sha256(coalesce(content, '')) || '.html' AS actual_key,
       name = sha256(coalesce(content, '')) || '.html' AS matches
FROM named WHERE regexp_full_match(name, '[0-9a-f]{64}\\.html')
"""
