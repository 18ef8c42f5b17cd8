"""Publishing results: append the fitted profiles, overwrite the channel report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Both results hold one row per segment (profiles) or per channel cohort
# (report), so one output file is enough and keeps the target free of
# thousands of tiny files.
SMALL_RESULT_FILES = 1


def append_profiles(profiles: DataFrame, target: str) -> None:
    """Append the rows of one run to the profiles table in one write; earlier rows stay."""
    profiles.coalesce(SMALL_RESULT_FILES).write.mode("append").parquet(target)


def overwrite_report(report: DataFrame, target: str) -> None:
    """Replace the channel report with ``report``."""
    report.coalesce(SMALL_RESULT_FILES).write.mode("overwrite").parquet(target)


def read_back(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
