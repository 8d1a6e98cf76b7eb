"""Where jobs keep what they write: the shared folder named by ``spark.checkpoint.dir``.

Jobs that materialise results (ingest, exports, checkpoints, stream state) write below this
folder, each run into a fresh sub-folder, so reruns never collide and nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). A session
    without one uses a sub-folder of its warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A not-yet-existing folder below the shared folder, unique to this run of ``job``."""
    return f"{shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one result feeds both a file sink and the returned DataFrame, so the plan runs
    once and a lost executor re-reads the checkpoint instead of recomputing the whole query.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``df``, computed once into a Parquet table in the shared folder.

    For results as long as the input: a checkpoint keeps rows uncompressed, at several times the size.
    """
    target = new_output_dir(df.sparkSession, "stored")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


class LatestTable:
    """Stores the table of each round of a loop, and then removes the one that it stored before.

    For loops that rewrite a large table: otherwise those of all rounds stay in the shared folder.
    """

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._folder
        self._folder = new_output_dir(spark, "round")
        df.write.parquet(self._folder)
        if before:
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        return spark.read.schema(df.schema).parquet(self._folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of each job as soon as it ends.

    For loops over large tables whose results are stored: otherwise the files of all rounds can pile up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
