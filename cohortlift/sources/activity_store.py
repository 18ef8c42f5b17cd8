"""One compact activity table, kept up to date from daily deliveries.

A delivery holds the rows received on one UTC day, some of them for days long
past. The table has a folder for each activity date, on one of two sides. A
merge writes the dates that it changes to the side not in use, and then a small
state file that says which side counts for each date and which deliveries are
in. Until that file is there, readers see the table as it was; a merge that
failed halfway is simply run again. No more than two copies of a date exist,
however many merges there were. Only one merge may run at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.sources.readers import utc_date, utc_midnight
from cohortlift.streaming.common import read_increments

KEYS = ["activity_date", "user_id", "join_date", "country_code", "platform"]
_ROWS = "activity_date date, user_id string, join_date date, country_code string, platform string, n_rows bigint, first_received_at timestamp, last_received_at timestamp, side int"
_STATE = "version bigint, deliveries array<date>, sides map<date,int>"


def _state(spark: SparkSession, store: str) -> tuple[int, set[dt.date], dict[dt.date, int]]:
    """Version, deliveries merged so far, and the side of each activity date."""
    rows = read_increments(spark, f"{store}/state", _STATE).select("version", "deliveries", "sides").collect()
    latest = max(rows, key=lambda r: r["version"], default=None)
    return (latest["version"], set(latest["deliveries"]), latest["sides"]) if latest else (0, set(), {})


def _on_side(sides: dict[dt.date, int], side: int) -> Column:
    return F.col("activity_date").isin([day for day, s in sides.items() if s == side])


def _current(spark: SparkSession, store: str, sides: dict[dt.date, int]) -> DataFrame:
    rows = read_increments(spark, f"{store}/days", _ROWS)
    return rows.filter(((F.col("side") == 0) & _on_side(sides, 0)) | ((F.col("side") == 1) & _on_side(sides, 1))).drop("side")


def read_activity_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per distinct activity row: how often it was delivered, and when first and last."""
    return _current(spark, store, _state(spark, store)[2]).select(*KEYS, "n_rows", "first_received_at", "last_received_at")


def delivered_days(activity: DataFrame) -> DataFrame:
    """The activity dates in each delivery. However many rows there are, this has one for each pair of days at most."""
    return activity.select(utc_date(F.col("received_at")).alias("delivery"), "activity_date").distinct()


def _rows_to_merge(activity: DataFrame, deliveries: list[dt.date], merged: set[dt.date]) -> DataFrame:
    """Rows of these deliveries, which are all between the first and last of them but those merged before."""
    received, end = F.col("received_at"), max(deliveries) + dt.timedelta(days=1)
    # Bounds on the stored column, not on a day made from it, let the scan skip files and row groups of other days.
    inside = (received >= utc_midnight(F.lit(min(deliveries)))) & (received < utc_midnight(F.lit(end)))
    return activity.filter(inside & ~utc_date(received).isin(sorted(merged)))


def merge_deliveries(activity: DataFrame, store: str, first: dt.date, last: dt.date, days: DataFrame | None = None) -> None:
    """Merge the deliveries of the days from ``first`` to ``last`` into the table; those already in it change nothing.

    days: the ``delivered_days`` of ``activity``, for callers that merge several times and have kept them.
    """
    spark = activity.sparkSession
    version, merged, sides = _state(spark, store)
    delivery = F.col("delivery")
    days = delivered_days(activity) if days is None else days
    missing = days.filter(delivery.between(F.lit(first), F.lit(last)) & ~delivery.isin(sorted(merged)))
    found = missing.agg(F.collect_set("activity_date").alias("days"), F.collect_set("delivery").alias("deliveries")).first()
    if not found["days"]:
        return
    new, received = _rows_to_merge(activity, found["deliveries"], merged), F.col("received_at")
    before = {d: sides[d] for d in found["days"] if d in sides}
    # New and stored rows are added up together, so that each is sent to its like only once.
    delivered = new.select(*KEYS, F.lit(1).cast("bigint").alias("n_rows"), received.alias("first_received_at"), received.alias("last_received_at"))
    rows = delivered.unionByName(_current(spark, store, before)).groupBy(*KEYS).agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_received_at").alias("first_received_at"), F.max("last_received_at").alias("last_received_at")
    )
    free = F.when(_on_side(before, 0), 1).otherwise(0)
    (
        rows.withColumn("side", free).hint("rebalance", "activity_date")
        .write.partitionBy("side", "activity_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{store}/days")
    )
    sides = sides | {d: 1 if before.get(d) == 0 else 0 for d in found["days"]}
    state = spark.createDataFrame([(version + 1, sorted(merged | set(found["deliveries"])), sides)], _STATE)
    state.coalesce(1).write.mode("overwrite").parquet(f"{store}/state/part={version % 2}")
