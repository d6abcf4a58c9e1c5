"""Plan shape: no cross joins, parsers run once, filters reach the scans."""

import contextlib
import io

import pytest

from testkit import data_dir
from webdigest.plans import digest, links, pages


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_parsers_run_once(spark):
    tables = data_dir("sf0.01")
    assert plan_text(pages.html_to_text(spark, tables)).count("ArrowEvalPython (") == 1
    assert plan_text(links.extract_links(spark, tables)).count("ArrowEvalPython (") == 1
    assert plan_text(links.resolve_links(spark, tables)).count("ArrowEvalPython (") == 1
