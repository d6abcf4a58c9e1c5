"""Relative-reference resolution of links against their page URL.

Spark has no URL resolver, so this is one Arrow-batched helper over
``urllib.parse.urljoin``, run together with link extraction: query and fragment are kept, ``<base>`` is ignored,
an empty href gives the page URL, non-hierarchical schemes (``mailto:``,
``tel:``, ``javascript:``) stay unchanged and an unparsable reference gives
null.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def resolve_url(base: str | None, href: str | None) -> str | None:
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


LINK_TYPE = T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("url", T.StringType())]))


@F.pandas_udf(LINK_TYPE)
def _page_links(base: pd.Series, html: pd.Series) -> pd.Series:
    from webdigest.functions.html import parse_links

    out = []
    for b, h in zip(base, html):
        hrefs = parse_links(h)
        out.append(None if hrefs is None else [{"href": x, "url": resolve_url(b, x)} for x in hrefs])
    return pd.Series(out, dtype=object)


_page_links_once = _page_links.asNondeterministic()


def page_links(base: Column, html: Column) -> Column:
    """``array<struct<href, url>>``: every ``<a href>`` of a page and its resolved URL.

    Parsing and resolution happen in one Python pass per page, so the body
    crosses to Python once and only the link pairs come back.
    """
    return _page_links_once(base, html)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _page_targets(base: pd.Series, html: pd.Series) -> pd.Series:
    from webdigest.functions.html import parse_links

    found = ((b, parse_links(h)) for b, h in zip(base, html))
    return pd.Series([None if hrefs is None else [resolve_url(b, x) for x in hrefs] for b, hrefs in found], dtype=object)


_page_targets_once = _page_targets.asNondeterministic()


def page_targets(base: Column, html: Column) -> Column:
    """``array<string>``: the URLs of :func:`page_links` alone, for jobs that don't need the links as written."""
    return _page_targets_once(base, html)
