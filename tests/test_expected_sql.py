"""Each job against DuckDB SQL stating its expected result, on the small scale and the odd tables."""

import pytest

from testkit import assert_same, data_dir, duck, rows_of_duck, rows_of_spark
from webdigest.plans import digest, pages


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_health(spark, scale):
    from pyspark.sql import functions as F

    tables = data_dir(scale)
    got = pages.fetch_health(spark, tables)
    exact = rows_of_duck(duck(tables), pages.FETCH_HEALTH_EXACT_SQL)
    assert_same(rows_of_spark(got.drop("n_urls_approx")), exact)
    distinct = dict(duck(tables).execute("SELECT host, count(DISTINCT url) FROM web_pages GROUP BY host").fetchall())
    for row in got.select("host", F.col("n_urls_approx")).collect():
        assert abs(row.n_urls_approx - distinct[row.host]) <= 0.1 * distinct[row.host]
