"""Daily active users per segment, maintained from the activity feed.

Each micro-batch stores the active days of each user and segment, one bit per day; reading
counts each day once over all batches. Nothing is dropped for being late, however late it comes, and no state is held between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.config import LtvConfig
from cohortlift.operators.facts import day_blocks, merged_blocks, with_days
from cohortlift.operators.lookups import country_code_pairs
from cohortlift.streaming.common import read_feed, read_stored, start

SEGMENT = ["country_name", "platform"]


def active_triples(activity: DataFrame, countries: DataFrame, config: LtvConfig) -> DataFrame:
    """(segment, day, user) of each row in the trailing window, from a streaming activity frame."""
    pairs = country_code_pairs(countries)
    rows = activity.filter(F.col("activity_date") >= F.lit(config.window_start)).join(
        pairs, activity["country_code"] == pairs["lookup_code"], "left"
    )
    rows = rows.filter(F.col("country_name").isNotNull() & F.col("platform").isNotNull())
    return rows.select(*SEGMENT, "activity_date", "user_id")


INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("bits", T.LongType()),
    ]
)


def start_daily_active_users(
    spark: SparkSession,
    activity_folder: str,
    countries: DataFrame,
    target: str,
    checkpoint: str,
    config: LtvConfig,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the streaming job; returns the ``StreamingQuery``."""
    stream = read_feed(spark, "activity", activity_folder, files_per_batch)
    triples = active_triples(stream, countries, config)
    return start(triples, lambda rows: day_blocks(rows, *SEGMENT), merged_blocks, target, checkpoint, available_now, "daily_active_users")


def read_daily_active_users(spark: SparkSession, target: str) -> DataFrame:
    """Current daily active users: distinct users over all batches per segment and day."""
    days = with_days(merged_blocks(read_stored(spark, target, INCREMENT_SCHEMA)))
    return days.groupBy(*SEGMENT, "activity_date").agg(F.count(F.lit(1)).alias("dau"))
