"""Display forms, approximate counts and sources on the test tables."""

import pytest
from pyspark.sql import functions as F

from cohortlift.config import DEFAULT_CONFIG
from cohortlift.operators import reshape
from cohortlift.plans import jobs
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.sources.readers import SchemaError, load_sources
from tests.helpers import data_dir

SEGMENT = ["country_name", "platform"]


@pytest.fixture(scope="module")
def plan(spark):
    s = load_sources(spark, data_dir("odd"), ("activity", "countries", "installs", "purchases", "guild_joins"))
    return CohortPlan(s, DEFAULT_CONFIG)


def test_transpose_round_trip(plan):
    long = plan.arpi.select(*SEGMENT, "join_date", "age", "arpi")
    back = reshape.untranspose_cohorts(reshape.transpose_cohorts(long, SEGMENT, "arpi"), SEGMENT, "arpi")
    assert long.exceptAll(back).count() == 0 and back.exceptAll(long).count() == 0


def test_wide_triangle_matches_long(spark, plan):
    long = plan.cells().select(*SEGMENT, "join_date", "age", "active")
    ages = list(range(98))
    wide = reshape.triangle_wide(long, SEGMENT, "active", ages, [f"d{a}" for a in ages])
    back = wide.unpivot([*SEGMENT, "join_date"], [f"d{a}" for a in ages], "col", "active").select(
        *SEGMENT, "join_date", F.expr("cast(substr(col, 2) as int)").alias("age"), "active"
    )
    assert long.exceptAll(back).count() == 0 and back.exceptAll(long).count() == 0


def test_approx_counts_are_close(spark):
    source = data_dir("odd")
    exact = jobs.retention_triangle(spark, source)
    approx = jobs.approx_retention_triangle(spark, source).withColumnRenamed("active", "estimate")
    joined = exact.join(approx, [*SEGMENT, "join_date", "age"], "full")
    bad = joined.filter(
        F.col("active").isNull()
        | F.col("estimate").isNull()
        | ((F.col("active") == 0) & (F.col("estimate") != 0))
        | (
            (F.abs(F.col("estimate") - F.col("active")) > 0.05 * F.col("active"))
            & (F.abs(F.col("estimate") - F.col("active")) > 2)
        )
    )
    assert bad.count() == 0


def test_missing_column_is_named(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([("us",)], "country_code string").write.parquet(f"{path}/countries.parquet")
    with pytest.raises(SchemaError, match="countries.*country_name"):
        load_sources(spark, path, ["countries"])
