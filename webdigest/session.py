"""Session helpers: shared scratch folders and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach (HDFS,
    S3, a shared mount).  In local mode only, an unset value is filled with a
    new temporary folder so that tests and one-machine runs work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            # Named in the session but not applied to the context: DataFrame.checkpoint needs it.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="webdigest-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/webdigest/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """Shuffle width for explicit repartitions: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))



_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``webdigest`` importable by the session's Python workers.

    Arrow UDFs and ``mapInPandas`` functions defined in this package are
    pickled by reference, so executors must import it.  The package is zipped
    once per SparkContext into the checkpoint root and added with
    ``addPyFile``; workers that can already import it are unaffected.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    from webdigest.sources.fs import filesystem

    target = f"{scratch_dir(spark, 'pyfiles')}/webdigest.zip"
    fs_, path = filesystem(target)
    fs_.create_dir(os.path.dirname(path), recursive=True)
    with fs_.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


def spread(df, min_partitions: int | None = None):
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores) before Python work.

    A small table stored in one file reads as one partition, which would run
    an Arrow UDF on one core.  Large inputs already have many partitions and
    are left as they are, so no shuffle is added where it buys nothing.
    """
    try:
        n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the layout to Spark
        return df
    if current >= n:
        return df
    return df.repartition(n)
