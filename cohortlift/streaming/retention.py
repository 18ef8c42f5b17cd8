"""Cohort retention maintained from the activity feed.

Each micro-batch stores its distinct activity rows (user, day, join date,
code, platform), so no row is dropped for being late. Rows that differ only in
the day are stored as one, with a bit per day.  The triangle is the batch
retention job over that table, so a late install-day row that creates or
changes a profile is reflected the next time the triangle is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlift.config import LtvConfig
from cohortlift.operators import cohorts
from cohortlift.operators.facts import day_blocks, merged_blocks, with_days
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.sources.readers import Sources
from cohortlift.streaming.common import read_feed, read_stored, start

PLACE = ["join_date", "country_code", "platform"]

INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("join_date", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("bits", T.LongType()),
    ]
)


def start_activity_store(
    spark: SparkSession,
    activity_folder: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    stream = read_feed(spark, "activity", activity_folder, files_per_batch)
    return start(stream, lambda rows: day_blocks(rows, *PLACE), merged_blocks, target, checkpoint, available_now, "activity_store")


def read_retention_triangle(
    spark: SparkSession, target: str, countries: DataFrame, installs: DataFrame, config: LtvConfig
) -> DataFrame:
    """The retention triangle over the activity rows stored so far."""
    activity = with_days(read_stored(spark, target, INCREMENT_SCHEMA))
    plan = CohortPlan(Sources(activity=activity, countries=countries, installs=installs), config)
    return cohorts.retention_triangle(plan.cells(written=False), plan.keys)
