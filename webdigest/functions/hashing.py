"""Content keys: pages are named by the SHA-256 of their UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(col: Column) -> Column:
    """Lower-case hex SHA-256 of the string's UTF-8 bytes."""
    return F.sha2(col, 256)


def content_key(col: Column) -> Column:
    """The object name of a page body: its content hash plus ``.html``."""
    return F.concat(content_hash(col), F.lit(".html"))


def is_content_key(name: Column) -> Column:
    """True when a file name is 64 lower-case hex digits followed by ``.html``."""
    return name.rlike(r"^[0-9a-f]{64}\.html$")
