"""Physical plans of the cohort model: distributed, JVM-side, pushed down."""

import contextlib
import io
import re

import pytest

from cohortlift.config import DEFAULT_CONFIG
from cohortlift.operators import cohorts, facts, outcomes
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.sources.readers import load_sources
from tests.fixtures import act, frames
from tests.helpers import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def plan(spark):
    s = load_sources(spark, data_dir("sf0.001"), ("activity", "countries", "installs", "purchases", "guild_joins"))
    return CohortPlan(s, DEFAULT_CONFIG)


def test_user_day_aggregate_is_distributed_and_pruned(plan):
    s = plan.sources
    units = facts.profile_units(plan.profiles, plan.keys, s.guild_joins)
    text = plan_text(facts.unit_days(units, s.activity, s.purchases, DEFAULT_CONFIG))
    assert "SinglePartition" not in text
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    # the window filter reaches the scan of active days
    assert "GreaterThanOrEqual(activity_date,2024-01-24)" in text
    # no scan of activity reads its arrival time
    assert "received_at" not in text


def test_retention_reads_no_days_before_the_window(plan):
    units = facts.profile_units(plan.profiles, plan.keys, None)
    days = plan_text(facts.unit_days(units, plan.sources.activity, None, DEFAULT_CONFIG))
    assert "GreaterThanOrEqual(activity_date,2024-01-24)" in days


def test_profiles_scan_activity_once(plan):
    assert plan_text(plan.profiles).count("/activity.parquet") == 1


def test_cohort_tables_stay_jvm_side(plan):
    for df in (plan.uplift, plan.arpi, plan.mean_curve, plan.points):
        text = plan_text(df)
        assert "SinglePartition" not in text
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_python_runs_only_in_the_fit(plan):
    text = plan_text(plan.fits)
    assert "EvalPython" not in text


def dealt_by(df) -> list[str]:
    """Columns by which rows are sent to other tasks, for each time that they are."""
    return re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(df))


def test_user_days_are_not_sent_once_they_are_rows(plan):
    s = plan.sources
    days = facts.user_day_facts(plan.profiles, s.activity, s.purchases, s.guild_joins, DEFAULT_CONFIG)
    assert dealt_by(days) and not any("activity_date" in columns for columns in dealt_by(days))


def test_revenue_bridge_sends_users_with_blocks_of_days(plan):
    s = plan.sources
    days = facts.user_day_facts(plan.profiles, s.activity, s.purchases, s.guild_joins, DEFAULT_CONFIG)
    bridge = outcomes.revenue_bridge(plan.profiles, s.activity, s.purchases, s.guild_joins, days, DEFAULT_CONFIG)
    assert not any("activity_date" in columns for columns in dealt_by(bridge))


def test_daily_users_are_sent_with_blocks_of_days(spark):
    s = frames(
        spark,
        activity=act("u1", 2, [0, 1, 1]) + act("u1", 2, [1], code="DE") + act("u2", 3, [0]),
        countries=[("us", "United States"), ("de", "Germany")],
    )
    segments = cohorts.daily_active_users(s.activity, s.countries, DEFAULT_CONFIG, ["country_name"])
    everyone = cohorts.global_daily_active_users(s.activity, DEFAULT_CONFIG)
    for users in (segments, everyone):
        assert not any("user_id" in columns and "activity_date" in columns for columns in dealt_by(users))
    counts = {(r["country_name"], r["activity_date"].day): r["dau"] for r in segments.collect()}
    assert counts == {("United States", 2): 1, ("United States", 3): 2, ("Germany", 3): 1}
    assert {r["activity_date"].day: r["dau"] for r in everyone.collect()} == {2: 1, 3: 2}


def test_uplift_is_counted_once_for_all_that_read_it(plan):
    files = plan.uplift.inputFiles()
    assert files and all("cohortlift-uplift" in f for f in files)
