"""The object-store inbox: which files wait, where they go, what is loaded.

A store listing is a DataFrame ``path, content, size_bytes, modified_at`` of
full object URIs below a bucket ``root``.  It can come from a snapshot table
or from :func:`webdigest.sources.store.read_store`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webdigest.functions.hashing import content_hash, content_key, is_content_key

INBOX = "unprocessed/"
ARCHIVE = "processed/"


def relative_key(path: Column, root: str) -> Column:
    """The object key after ``root/`` (null for paths outside the root)."""
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_inbox_file(path: Column, size: Column, root: str) -> Column:
    """An HTML file waiting directly in ``root/unprocessed/``.

    The name ends in ``.html`` (case-sensitive) and does not start with ``_``
    or ``.``; sub-folders, partial uploads, side files and zero-byte objects
    are not inbox files.
    """
    prefix = root.rstrip("/") + "/" + INBOX
    name = F.substring(path, len(prefix) + 1, 1 << 30)
    # A plain prefix test on the path is pushed into the Parquet scan.
    return (
        path.startswith(prefix)
        & ~name.contains("/")
        & name.endswith(".html")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (size > 0)
    )


def archive_key(path: Column, root: str) -> Column:
    """Where an object goes when archived: every ``unprocessed/`` in its key becomes ``processed/``.

    Only the key after the root is rewritten, never the root itself.
    """
    return F.concat(F.lit(root.rstrip("/") + "/"), F.replace(relative_key(path, root), F.lit(INBOX), F.lit(ARCHIVE)))


def inbox_files(store: DataFrame, root: str) -> DataFrame:
    """Inbox files of a store listing, with their ``content_hash``."""
    return store.where(is_inbox_file(F.col("path"), F.col("size_bytes"), root)).withColumn(
        "content_hash", content_hash(F.col("content"))
    )


def archive_keys(store: DataFrame, root: str) -> DataFrame:
    """``path, archive_path`` of every object whose key contains ``unprocessed/``."""
    return store.where(relative_key(F.col("path"), root).contains(INBOX)).select(
        "path", archive_key(F.col("path"), root).alias("archive_path")
    )


def loaded_hashes(news: DataFrame) -> DataFrame:
    """Distinct content hashes already in ``news``."""
    return news.where(F.col("content_hash").isNotNull()).select("content_hash").distinct()


def archive_manifest(store: DataFrame, news: DataFrame, root: str) -> DataFrame:
    """Inbox files whose content is already in ``news``: ``path, content_hash, archive_path, target_exists``."""
    files = inbox_files(store, root).join(loaded_hashes(news), "content_hash", "left_semi")
    manifest = files.select("path", "content_hash", archive_key(F.col("path"), root).alias("archive_path"))
    targets = store.select(F.col("path").alias("archive_path"), F.lit(True).alias("target_exists"))
    return manifest.join(targets, "archive_path", "left").select(
        "path", "content_hash", "archive_path", F.coalesce("target_exists", F.lit(False)).alias("target_exists")
    )


def unloaded_inbox_files(store: DataFrame, news: DataFrame, responses: DataFrame, root: str) -> DataFrame:
    """Inbox files whose content is not in ``news`` yet, with their number of model attempts."""
    files = inbox_files(store, root).join(loaded_hashes(news), "content_hash", "left_anti")
    attempts = responses.groupBy("content_hash").agg(F.count(F.lit(1)).alias("n_attempts"))
    return files.join(attempts, "content_hash", "left").select(
        "path", "content_hash", F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts")
    )


def scan_html_files(store: DataFrame, root: str) -> DataFrame:
    """``path, value``: every inbox file with its whole content, unchanged."""
    return store.where(is_inbox_file(F.col("path"), F.col("size_bytes"), root)).select(
        "path", F.col("content").alias("value")
    )


def list_objects(store: DataFrame, root: str, prefix: str = INBOX) -> DataFrame:
    """Objects under ``root/prefix`` at any depth, any name: ``path, size_bytes, modified_at``."""
    start = root.rstrip("/") + "/" + prefix
    return store.where(F.col("path").startswith(start)).select("path", "size_bytes", "modified_at")


def verify_content_keys(store: DataFrame) -> DataFrame:
    """Objects named by a content key, with the key of their actual content."""
    named = store.where(is_content_key(file_name(F.col("path"))))
    return named.select(
        "path",
        file_name(F.col("path")).alias("expected_key"),
        content_key(F.coalesce(F.col("content"), F.lit(""))).alias("actual_key"),
    ).withColumn("matches", F.col("expected_key") == F.col("actual_key"))
