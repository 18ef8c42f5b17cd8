"""Purchase totals per user and UTC day, maintained from the purchase feed.

Every row counts, redelivered copies and refunds included, so no state is
needed: each batch adds its partial sums and row counts, and the read side
adds the partials up.  Counts of non-NULL amounts keep the rule that a sum
of only NULL values is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.sources.readers import utc_date
from cohortlift.streaming.common import read_feed, read_stored, start

INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("gross", T.DecimalType(28, 2)),
        T.StructField("net", T.DecimalType(28, 2)),
        T.StructField("n_gross", T.LongType()),
        T.StructField("n_net", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def revenue_increment(batch: DataFrame) -> DataFrame:
    return batch.groupBy("user_id", utc_date(F.col("purchase_ts")).alias("purchase_date")).agg(
        F.sum("gross").cast("decimal(28,2)").alias("gross"),
        F.sum("net").cast("decimal(28,2)").alias("net"),
        F.count("gross").alias("n_gross"),
        F.count("net").alias("n_net"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def added_up(increments: DataFrame) -> DataFrame:
    """One row per user and day, in place of one for each batch."""
    totals = increments.groupBy("user_id", "purchase_date").agg(*(F.sum(c).alias(c) for c in ("gross", "net", "n_gross", "n_net", "n_rows")))
    return totals.select(*(F.col(f.name).cast(f.dataType) for f in INCREMENT_SCHEMA.fields))


def start_daily_user_revenue(
    spark: SparkSession,
    purchases_folder: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    stream = read_feed(spark, "purchases", purchases_folder, files_per_batch)
    return start(stream, revenue_increment, added_up, target, checkpoint, available_now, "daily_user_revenue")


def read_daily_user_revenue(spark: SparkSession, target: str) -> DataFrame:
    inc = read_stored(spark, target, INCREMENT_SCHEMA)
    return inc.groupBy("user_id", "purchase_date").agg(
        F.when(F.sum("n_gross") > 0, F.sum("gross")).cast("decimal(28,2)").alias("gross"),
        F.when(F.sum("n_net") > 0, F.sum("net")).cast("decimal(28,2)").alias("net"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
    )
