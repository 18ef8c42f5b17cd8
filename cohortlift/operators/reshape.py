"""Display forms of the long cohort tables: one column per age, or cohorts as columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def triangle_wide(long: DataFrame, keys: list[str], value: str, ages: list[int], names: list[str]) -> DataFrame:
    """One row per cohort and one column per age (``names[i]`` holds age ``ages[i]``)."""
    wide = long.groupBy(*keys, "join_date").pivot("age", ages).agg(F.first(value))
    return wide.select(*keys, "join_date", *[F.col(str(a)).alias(n) for a, n in zip(ages, names)])


def transpose_cohorts(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Ages as rows and cohort dates as columns (named ``yyyy-MM-dd``), per segment.

    A missing value of an existing cell is written as NaN, so that it stays
    apart from the NULL of a cohort the segment does not have; the reverse
    turns it back into NULL.
    """
    labelled = long.withColumn("cohort", F.date_format("join_date", "yyyy-MM-dd")).withColumn(
        value, F.coalesce(F.col(value).cast("double"), F.lit(float("nan")))
    )
    return labelled.groupBy(*keys, "age").pivot("cohort").agg(F.first(value)).orderBy(*keys, "age")


def untranspose_cohorts(wide: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Back from ``transpose_cohorts`` to long form; cohorts a segment lacks are dropped."""
    cohort_cols = [c for c in wide.columns if c not in (*keys, "age")]
    long = wide.unpivot([*keys, "age"], cohort_cols, "cohort", value)
    return long.filter(F.col(value).isNotNull()).select(
        *keys,
        F.to_date("cohort").alias("join_date"),
        "age",
        F.when(~F.isnan(value), F.col(value)).alias(value),
    )
