"""Approximate distinct counts for very large inputs.

HyperLogLog sketches merge map-side, so the rows of a group need no shuffle by
user to remove repeats: a sketch only records whether a user was seen.  A
sketch of few users lists them and stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.operators.lookups import country_lookup_join

#: Base-2 logarithm of a full sketch's registers; 14 gives a standard error of 0.8 %.
LOG_REGISTERS = 14


def approx_users() -> Column:
    """Estimated distinct user_id of a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", LOG_REGISTERS)).cast("double")


def approx_daily_active_users(
    activity: DataFrame, countries: DataFrame, config: LtvConfig, keys: list[str]
) -> DataFrame:
    """Estimated distinct users per segment and day over the trailing window (same rows as the exact count)."""
    rows = country_lookup_join(activity.filter(F.col("activity_date") >= F.lit(config.window_start)), countries)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    for k, kept in (("country_name", config.markets), ("platform", config.platforms)):
        if kept is not None:
            rows = rows.filter(F.col(k).isin(list(kept)))
    return rows.groupBy(*keys, "activity_date").agg(
        approx_users().alias("dau")
    )


def approx_retention_triangle(
    profiles: DataFrame,
    activity: DataFrame,
    max_date: DataFrame,
    keys: list[str],
    config: LtvConfig,
) -> DataFrame:
    """Estimated distinct users per cohort and age 0..horizon; 0 where nobody was active."""
    users = profiles.select("user_id", "join_date", *keys).distinct()
    recent = activity.filter(F.col("activity_date") >= F.lit(config.window_start))
    rows = (
        users.join(recent.select("user_id", "activity_date"), "user_id")
        .withColumn("age", F.datediff("activity_date", "join_date"))
        .filter((F.col("age") >= 0) & (F.col("age") <= config.max_age))
        .filter(F.col("join_date") <= max_date.scalar())
    )
    counts = rows.groupBy(*keys, "join_date", "age").agg(
        approx_users().alias("active")
    )
    grid = users.select(*keys, "join_date").distinct().select(
        *keys, "join_date", F.explode(F.sequence(F.lit(0), F.lit(config.horizon))).alias("age")
    )
    return grid.join(counts, [*keys, "join_date", "age"], "left").select(
        *keys, "join_date", F.col("age").cast("int").alias("age"), F.coalesce("active", F.lit(0.0)).alias("active")
    )
