"""Session helpers: scratch folders, spreading small inputs, shipping the package."""

import zipfile

from webdigest.session import checkpoint_root, scratch_dir, ship_package, spread
from webdigest.sources.fs import filesystem, normalize_uri


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_spread_only_widens_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4).rdd.getNumPartitions() == 6


def test_package_is_zipped_for_workers(spark):
    import glob

    ship_package(spark)
    root = checkpoint_root(spark).replace("file:", "")
    zips = glob.glob(f"{root}/webdigest/pyfiles-*/webdigest.zip")
    assert zips
    names = zipfile.ZipFile(zips[0]).namelist()
    assert "webdigest/functions/html.py" in names and "webdigest/plans/crawl.py" in names


def test_uri_normalisation():
    assert normalize_uri("s3a://bucket/k") == "s3://bucket/k"
    assert normalize_uri("file:/tmp/x") == "file:///tmp/x"
    assert normalize_uri("/tmp/x") == "file:///tmp/x"
    fs_, path = filesystem("file:/tmp")
    assert path == "/tmp"
