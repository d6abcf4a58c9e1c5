"""The ``news`` table: date ranges, ordering, preview, dedup, stamping, merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.functions.dates import as_date, ntz_literal
from webdigest.functions.text import ellipsize
from webdigest.operators.ranking import global_rank

NEWS_COLUMNS = ("id", "title", "origin", "resume", "transcription", "collected_at", "content_hash")
TEXT_COLUMNS = ("title", "origin", "resume", "transcription")


def news_schema_columns(news: DataFrame) -> DataFrame:
    """The news columns with their declared types (``collected_at`` zone-less)."""
    return news.select(
        F.col("id").cast("long"),
        *[F.col(c).cast("string") for c in TEXT_COLUMNS],
        F.col("collected_at").cast("timestamp_ntz"),
        F.col("content_hash").cast("string"),
    )


def range_bounds(start_date, end_date) -> tuple[dt.datetime, dt.datetime]:
    """``start_date`` at 00:00:00 and ``end_date`` at 23:59:59, zone-less."""
    start, end = as_date(start_date), as_date(end_date)
    return dt.datetime.combine(start, dt.time(0, 0, 0)), dt.datetime.combine(end, dt.time(23, 59, 59))


def filter_news_by_date(news: DataFrame, start_date, end_date, whole_end_day: bool = False) -> DataFrame:
    """Rows collected from ``start_date`` 00:00:00 through ``end_date`` 23:59:59, inclusive.

    With ``whole_end_day`` the end bound is the next midnight, exclusive, so the
    last fraction of the end day's final second is kept too.  The bounds are
    literals on the bare column, so Parquet row groups outside the range are
    skipped and a date-partitioned table prunes folders; a reversed range
    selects nothing.
    """
    lo, hi = range_bounds(start_date, end_date)
    ts = F.col("collected_at")
    lower = ts >= ntz_literal(lo)
    if whole_end_day:
        upper = ts < ntz_literal(as_date(end_date) + dt.timedelta(days=1))
    else:
        upper = ts <= ntz_literal(hi)
    condition = ts.isNotNull() & lower & upper
    if "collected_date" in news.columns:
        # The table's partition column: the same range on it prunes whole folders.
        day = F.col("collected_date")
        condition = condition & (day >= F.lit(as_date(start_date))) & (day <= F.lit(as_date(end_date)))
    return news.where(condition)


def project_news_items(news: DataFrame) -> DataFrame:
    """News rows as newsletter items: ``resume`` is ``description``, ``collected_at`` is ``date``."""
    return news.select(
        "id",
        "title",
        "origin",
        F.col("resume").alias("description"),
        "transcription",
        F.col("collected_at").alias("date"),
    )


def newest_first_order():
    """Newest ``collected_at`` first, ties by larger id, null times last."""
    return [F.col("collected_at").desc_nulls_last(), F.col("id").desc()]


def news_in_range(news: DataFrame, start_date, end_date) -> DataFrame:
    """News items collected in the range, ranked newest first (ties by larger id)."""
    rows = filter_news_by_date(news, start_date, end_date).select(*NEWS_COLUMNS[:6])
    ranked = global_rank(rows, newest_first_order(), "rank")
    return ranked.select(
        "id",
        "title",
        "origin",
        F.col("resume").alias("description"),
        "transcription",
        F.col("collected_at").alias("date"),
        F.col("rank").cast("int").alias("rank"),
    )


def news_newest_first(news: DataFrame) -> DataFrame:
    """``id, collected_at, rank`` over the whole table, newest first, null times last."""
    return global_rank(news.select("id", "collected_at"), newest_first_order(), "rank")


def preview_news(news: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest id, long text cut as a console preview shows it."""
    first = news.select("id", *TEXT_COLUMNS).orderBy("id").limit(n)
    return first.select("id", *[ellipsize(F.col(c), width).alias(c) for c in TEXT_COLUMNS])


def dedup_news(news: DataFrame) -> DataFrame:
    """Rows kept after collapsing loads of the same page: ``id, content_hash, n_copies``.

    Rows sharing a content hash keep the least id; rows without a hash stay.
    The group aggregate combines map-side, so a page loaded many times costs
    one partial row per task.
    """
    hashed = news.where(F.col("content_hash").isNotNull())
    groups = hashed.groupBy("content_hash").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"))
    alone = news.where(F.col("content_hash").isNull()).select("id", "content_hash", F.lit(1).cast("long").alias("n_copies"))
    return groups.select("id", "content_hash", "n_copies").unionByName(alone)


def next_ids(records: DataFrame, news: DataFrame | int, key: str = "content_hash") -> DataFrame:
    """Give each record an id above every id already in ``news`` (the table, or its highest id).

    Ids are that maximum plus a global rank of ``key`` (one row per key), so
    they are unique and never collide with stored rows.
    """
    top = news if isinstance(news, int) else news.agg(F.max("id")).first()[0] or 0
    ranked = global_rank(records, [F.col(key)], "_seq")
    return ranked.withColumn("id", (F.lit(top) + F.col("_seq")).cast("long")).drop("_seq")


def stamp_news(records: DataFrame, news: DataFrame | int, run_time) -> DataFrame:
    """``content_hash, id, collected_at`` for new records: a fresh id and the load time."""
    ids = next_ids(records.select("content_hash").distinct(), news)
    return ids.select("content_hash", "id", ntz_literal(run_time).alias("collected_at"))


def merge_news(news: DataFrame, source: DataFrame, run_time) -> tuple[DataFrame, DataFrame]:
    """Upsert ``source`` (one row per content hash, four text fields) into ``news``.

    Returns ``(new_table, report)``.  Rows whose hash is in ``source`` get the
    new text and keep id and time; other source hashes are inserted with a new
    id and ``run_time``.  ``report`` has ``content_hash, action, n_rows``.
    """
    src = source.select("content_hash", *[F.col(c).alias(f"new_{c}") for c in TEXT_COLUMNS])
    present = news.where(F.col("content_hash").isNotNull()).groupBy("content_hash").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # Rows without a hash (older loads) skip the join, so they cannot pile
    # into the one task that null keys would share.
    keyed = news.where(F.col("content_hash").isNotNull())
    updated = keyed.join(src, "content_hash", "left").select(
        "id",
        *[F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) for c in TEXT_COLUMNS],
        "collected_at",
        "content_hash",
    ).unionByName(news.where(F.col("content_hash").isNull()).select(*NEWS_COLUMNS))
    fresh = source.join(present, "content_hash", "left_anti")
    inserted = next_ids(fresh, news).select(
        "id", *TEXT_COLUMNS, ntz_literal(run_time).alias("collected_at"), "content_hash"
    )
    table = updated.select(*NEWS_COLUMNS).unionByName(inserted.select(*NEWS_COLUMNS))
    report = source.select("content_hash").join(present, "content_hash", "left").select(
        "content_hash",
        F.when(F.col("n_rows").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("action"),
        F.coalesce(F.col("n_rows"), F.lit(1)).cast("long").alias("n_rows"),
    )
    return table, report


# The image table's URL column is VARCHAR(258).
IMAGE_URL_MAX = 258


def validate_images(images: DataFrame, news: DataFrame) -> DataFrame:
    """``image_id, valid, reason`` of staged image rows against the image table's rules.

    Rules, in order: ``url_missing``, ``url_too_long`` (over 258 code points,
    padding included), ``unknown_news``.  Rows with a null ``news_id`` skip
    the lookup join, so a large share of nulls cannot pile into one task.
    """
    with_ref = images.where(F.col("news_id").isNotNull())
    no_ref = images.where(F.col("news_id").isNull()).withColumn("_known", F.lit(True))
    ids = news.select(F.col("id").alias("news_id"), F.lit(True).alias("_known")).distinct()
    checked = with_ref.join(ids, "news_id", "left").unionByName(no_ref)
    failures = F.array_compact(
        F.array(
            F.when(F.col("url").isNull(), F.lit("url_missing")),
            F.when(F.char_length("url") > IMAGE_URL_MAX, F.lit("url_too_long")),
            F.when(F.col("_known").isNull(), F.lit("unknown_news")),
        )
    )
    return checked.select(
        "image_id",
        (F.size(failures) == 0).alias("valid"),
        F.when(F.size(failures) > 0, F.array_join(failures, ",")).alias("reason"),
    )


def news_by_origin(news: DataFrame) -> DataFrame:
    """News per outlet and collection day, outlet spellings folded.

    The outlet is a model guess, so one outlet appears in several spellings;
    case and surrounding white space are folded into ``origin_key``.  Rows
    without a collection time count under a null day.
    """
    from webdigest.functions.text import strip_ws

    keyed = news.select(
        F.lower(strip_ws(F.col("origin"))).alias("origin_key"),
        F.to_date("collected_at").alias("day"),
        "content_hash",
    )
    return keyed.groupBy("origin_key", "day").agg(
        F.count(F.lit(1)).alias("n_news"),
        F.count_distinct("content_hash").alias("n_pages"),
    )
