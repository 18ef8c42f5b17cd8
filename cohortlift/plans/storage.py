"""Where intermediate and published tables live.

Intermediate tables are written as Parquet in the folder the cluster names in
``spark.checkpoint.dir``. Where that is unset, the warehouse folder serves, unless
it lies on a local disk that the executors of a cluster don't share. Published tables go wherever the caller says.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Tables that materialize writes while materialize_only runs its steps.
_steps: ContextVar[list | None] = ContextVar("steps", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables; fails if the session names none."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        # Spark names a folder beside the running program where no warehouse is set.
        found = spark.conf.get("spark.sql.warehouse.dir", None)
        on_one_machine = spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster")
        if found and not on_one_machine and found.startswith(("file:", "/")):
            found = None
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return found.rstrip("/")


def materialize(df: DataFrame, name: str = "table", compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The table is computed once, in one job, and what reads it survives the loss
    of the executors that built it. It is removed when the application ends.
    compression: the session's, unless given.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cohortlift-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(location)
    if (steps := _steps.get()) is not None:
        steps.append((files, location))
    return spark.read.schema(df.schema).parquet(path)


def materialize_only(build: Callable[[], DataFrame], name: str = "table") -> DataFrame:
    """Write what ``build`` returns, and remove the tables that it materialized on the way.

    Nothing outside ``build`` may read those tables.
    """
    steps: list = []
    outer = _steps.set(steps)
    try:
        result = build()
    finally:
        _steps.reset(outer)
    table = materialize(result, name)
    for files, location in steps:
        files.delete(location, True)
    return table


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query when it ends, not when its DataFrames are garbage.

    For steps that follow one another through materialized tables: a query that runs again would shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def default_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a published table when the caller gives none.

    Taken from ``spark.cohortlift.outputDir``, else from the shared folder.
    """
    base = spark.conf.get("spark.cohortlift.outputDir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/cohortlift-{name}-{uuid.uuid4().hex}"
