"""Skew-safe ranks and running sums against plain window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from webdigest.operators.ranking import global_rank, rank_within, running_totals


def _data(spark):
    # One hot group holding most rows, plus small ones; ties on v broken by id.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}", (i * 37) % 101) for i in range(2000)]
    return spark.createDataFrame(rows, "id long, g string, v long")


def test_global_rank(spark):
    df = _data(spark)
    got = global_rank(df, [F.col("v").desc(), F.col("id")], "r", num_slices=7)
    want = df.withColumn("r", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id"))))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_rank_within_groups(spark):
    df = _data(spark)
    got = rank_within(df, ["g"], [F.col("v"), F.col("id").desc()], "r", num_slices=9)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v"), F.col("id").desc())))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_running_totals(spark):
    df = _data(spark)
    got = running_totals(df, [F.col("v"), F.col("id")], {"n": F.lit(1), "s": F.col("v")}, num_slices=5)
    w = Window.orderBy("v", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.count(F.lit(1)).over(w)).withColumn("s", F.sum("v").over(w))
    assert sorted(got.select("id", "n", "s").collect()) == sorted(want.select("id", "n", "s").collect())
