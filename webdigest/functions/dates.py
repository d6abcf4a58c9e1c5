"""Day bounds for date-range queries, on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(date_col: Column) -> Column:
    """``date`` at 00:00:00, zone-less."""
    return F.make_timestamp_ntz(F.year(date_col), F.month(date_col), F.dayofmonth(date_col), F.lit(0), F.lit(0), F.lit(0))


def day_end(date_col: Column) -> Column:
    """``date`` at 23:59:59, zone-less; the last fraction of the second is outside."""
    return F.make_timestamp_ntz(F.year(date_col), F.month(date_col), F.dayofmonth(date_col), F.lit(23), F.lit(59), F.lit(59))


def iso_timestamp(ts: Column) -> Column:
    """ISO 8601 text of a zone-less timestamp, with microseconds only when non-zero."""
    # date_format would go through the session's zone, which shifts times that the zone skips.
    text = F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))
    whole, fraction = F.substring_index(text, ".", 1), F.substring_index(text, ".", -1)
    return F.when(F.contains(text, F.lit(".")), F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(text)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal that means the same wall-clock time in any session.

    Naive Python datetimes passed to ``lit`` are converted through the
    machine's zone and back through the session's, which shifts them when the
    two differ; going through text avoids both.
    """
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def instant_literal(value) -> Column:
    """A timestamp literal for an instant; naive values are read as UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(str(value)).cast("timestamp")
