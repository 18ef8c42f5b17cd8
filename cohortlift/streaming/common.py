"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortlift.sources.schemas import SCHEMAS


def read_feed(spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of input ``name`` from ``folder`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


#: Tables of one level that are folded into one of the next.
FOLDED = 8


def _progress(spark: SparkSession, target: str) -> tuple[int, int]:
    """How many batches are stored in ``target``, and the id of the last one."""
    rows = read_increments(spark, f"{target}/state", "batches bigint, last_batch bigint").select("batches", "last_batch").collect()
    return max(((r["batches"], r["last_batch"]) for r in rows), default=(0, -1))


def _table(target: str, level: int, number: int) -> str:
    # Twice as many places as a level needs, so that one is reused long after its rows have moved on.
    return f"{target}/level={level}/place={number % (2 * FOLDED)}"


def _current(target: str, batches: int) -> list[str]:
    """The tables that together hold that many batches."""
    paths, level = [], 0
    while batches:
        paths += [_table(target, level, n) for n in range(batches - batches % FOLDED, batches)]
        batches, level = batches // FOLDED, level + 1
    return paths


def store_increment(increment: DataFrame, batch_id: int, target: str, fold: Callable[[DataFrame], DataFrame]) -> None:
    """Add the increment of one micro-batch to ``target``; one that is already in changes nothing.

    Every eight tables are folded into one of the next level, and eight of
    those again, so few tables exist however long the stream runs, and a row is
    seldom rewritten. New tables never replace current ones. They count once the
    state file names them, which is written last: a batch that failed halfway
    is simply run again.
    """
    spark, schema = increment.sparkSession, increment.schema
    batches, last = _progress(spark, target)
    if batch_id <= last:
        return
    increment.write.mode("overwrite").parquet(_table(target, 0, batches))
    level, number = 0, batches
    while (number + 1) % FOLDED == 0:
        parts = [_table(target, level, n) for n in range(number + 1 - FOLDED, number + 1)]
        level, number = level + 1, number // FOLDED
        fold(spark.read.schema(schema).parquet(*parts)).write.mode("overwrite").parquet(_table(target, level, number))
    state = spark.range(1).select(F.lit(batches + 1).cast("bigint").alias("batches"), F.lit(batch_id).cast("bigint").alias("last_batch"))
    state.write.mode("overwrite").parquet(f"{target}/state/part={batches % 2}")


def read_stored(spark: SparkSession, target: str, schema) -> DataFrame:
    """All increments stored so far, partly folded (an empty frame before the first batch).

    Read it before the running stream has stored eight more batches; after
    that its files may be gone, and it has to be opened again.
    """
    target = target.rstrip("/")
    paths = _current(target, _progress(spark, target)[0])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start(
    stream: DataFrame,
    increment: Callable[[DataFrame], DataFrame],
    fold: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
):
    """Start a query that stores ``increment(batch)`` of every micro-batch in ``target``.

    ``fold`` combines the rows of several increments into fewer of the same
    columns. A target belongs to one checkpoint folder.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        store_increment(increment(batch), batch_id, target.rstrip("/"), fold)

    writer: DataStreamWriter = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_increments(spark: SparkSession, target: str, schema) -> DataFrame:
    """The Parquet files under ``target`` (an empty frame before the first are written)."""
    try:
        return spark.read.schema(schema).parquet(target)
    except Exception as err:  # the folder does not exist before the first write
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
