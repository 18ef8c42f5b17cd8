"""The seven-user fixture, checked against values worked out by hand."""

import datetime as dt

import pytest

from cohortlift.config import LtvConfig
from cohortlift.operators import cohorts, curves
from cohortlift.plans.cohort_plan import CohortPlan
from tests.fixtures import day, golden

CONFIG = LtvConfig(as_of=dt.date(2024, 4, 4))


@pytest.fixture(scope="module")
def plan(spark):
    return CohortPlan(golden(spark), CONFIG)


def _by_cohort(df, col):
    return {r["join_date"]: r[col] for r in df.collect()}


def test_retention(plan):
    tri = cohorts.retention_triangle(plan.cells(), plan.keys).filter("age <= 3").collect()
    got = {}
    for r in tri:
        got.setdefault(r["join_date"], [0] * 4)[r["age"]] = r["active"]
    assert got[day(1)] == [2, 2, 1, 1]
    assert got[day(2)] == [2, 2, 1, 0]
    assert got[day(3)] == [2, 1, 0, 0]
    assert got[day(4)] == [1, 0, 0, 0]


def test_uplift_table(plan):
    rows = {r["join_date"]: r for r in plan.uplift.collect()}
    assert set(rows) == {day(1), day(2), day(3)}  # the newest cohort is dropped
    assert [rows[day(d)]["org_installs"] for d in (1, 2, 3)] == [1, 1, 1]
    assert [rows[day(d)]["dau"] for d in (1, 2, 3)] == [2, 4, 5]
    assert [rows[day(d)]["retained"] for d in (1, 2, 3)] == [0, 4, 3]
    assert [rows[day(d)]["uplift"] for d in (1, 2, 3)] == [0, 1, 1]


def test_arpi(plan):
    cells = {(r["join_date"], r["age"]): r["arpi"] for r in plan.arpi.filter("age <= 3").collect()}
    expected = {
        day(1): [None, 0.497512, 1.492537, 1.492537],
        day(2): [None, 1.661130, 1.661130, None],
        day(3): [None, None, None, None],
    }
    for d, values in expected.items():
        for age, v in enumerate(values):
            got = cells[(d, age)]
            if v is None:
                assert got is None, (d, age, got)
            else:
                assert got == pytest.approx(v, abs=1e-6), (d, age)


def test_mean_curve_and_ranking(plan):
    means = {r["age"]: r["mean_arpi"] for r in plan.mean_curve.collect()}
    assert [means[a] for a in (1, 2, 3)] == pytest.approx([1.079321, 1.576833, 1.492537], abs=1e-6)
    ranked = curves.ranked_curve(plan.mean_curve, plan.keys).orderBy("x").collect()
    assert [r["age"] for r in ranked[:3]] == [1, 3, 2]


def test_calendar_alignment(spark):
    p = CohortPlan(golden(spark), CONFIG.with_(alignment="calendar"))
    rows = {r["join_date"]: r for r in p.uplift.collect()}
    assert [rows[day(d)]["retained"] for d in (1, 2, 3)] == [0, 2, 3]
    # 2/4 * 2 = 0.5 rounds to the even neighbour 0
    assert [rows[day(d)]["uplift"] for d in (1, 2, 3)] == [0, 0, 1]


def test_paid_only_installs(spark):
    p = CohortPlan(golden(spark), CONFIG.with_(paid_only=True))
    assert sorted(_by_cohort(p.uplift, "installs").values()) == [1, 1, 1]


def test_zero_fill_counts_matured_cohorts_without_purchases(spark):
    p = CohortPlan(golden(spark), CONFIG.with_(zero_fill=True))
    cells = {(r["join_date"], r["age"]): r["arpi"] for r in p.arpi.filter("age <= 2").collect()}
    # cohort 04-03: no organic revenue, 5.00 paid at age 1, installs 2 + uplift 1
    assert cells[(day(3), 0)] == pytest.approx(0.0)
    assert cells[(day(3), 1)] == pytest.approx(5.0 / 3.01)
    assert cells[(day(3), 2)] is None  # not reached yet


def test_display_formats(spark):
    from pyspark.sql import functions as F

    from cohortlift.functions.numeric import dollars, percent

    row = spark.createDataFrame([(1234.5, 0.253), (None, None)], "amount double, ratio double").select(
        dollars(F.col("amount")).alias("d"), percent(F.col("ratio")).alias("p")
    ).collect()
    assert (row[0]["d"], row[0]["p"]) == ("$1,234.50", "25.3%")
    assert (row[1]["d"], row[1]["p"]) == (None, None)
