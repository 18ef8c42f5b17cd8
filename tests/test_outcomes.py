"""Curves, spend, channel report, milestones and forecasts against values worked out by hand.

The inputs are the seven users of ``fixtures.golden``; those with a touch came
through Facebook.  Spend is made up: 2, 6, 3 and 5 dollars on the four days,
and nobody came through Facebook on the fourth.
"""

import datetime as dt
import math
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlift.config import FitBounds, LtvConfig
from cohortlift.operators import approx, cohorts, curves, facts, outcomes, profiles, roi, spend
from cohortlift.plans import channel_report, cohort_plan
from cohortlift.plans.backfill import BackfillPlan, as_of_view, backfill_profiles, days_table
from cohortlift.plans.channel_report import ChannelReportPlan
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.plans.storage import materialize
from tests.fixtures import APP, act, at, day, frames, golden, install

CONFIG = LtvConfig(as_of=dt.date(2024, 4, 4))
SEGMENT = ["country_name", "platform"]


@pytest.fixture(scope="module")
def sources(spark):
    s = golden(spark)
    cost = [(day(d), "c1", "facebook", "iOS", Decimal(x), APP) for d, x in ((1, 2), (2, 6), (3, 3), (4, 5))]
    s.ad_spend = frames(spark, ad_spend=cost).ad_spend
    return s


@pytest.fixture(scope="module")
def plan(sources):
    return CohortPlan(sources, CONFIG)


@pytest.fixture(scope="module")
def report(sources, plan):
    return ChannelReportPlan(sources, CONFIG, plan.profiles)


def by(df, key, *columns):
    return {r[key]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_adjusted_cost_per_install(report):
    got = by(report.cohorts, "join_date", "installs", "retained", "uplift", "spend", "acpi")
    assert got == {
        day(1): (1, 0, 0, 2, 2.0),
        day(2): (1, 2, 0, 6, 6.0),
        day(3): (1, 3, 1, 3, 1.5),
        day(4): (0, 1, 0, 5, None),
    }


def test_payback_yield_and_roi(report):
    rows = by(report.metrics(), "date", "days_to_backout", "current_yield", "d7_roi")
    assert rows[day(1)] == (2, pytest.approx(3 / 1.01 / 2), 0.0)
    assert rows[day(2)] == (None, pytest.approx(3 / 1.01 / 6), 0.0)
    assert rows[day(3)] == (None, 0.0, 0.0)
    assert rows[day(4)] == (None, None, None)
    net = by(report.net_of_fee(), "date", "days_to_backout", "current_yield")
    assert net[day(1)] == (2, pytest.approx(0.7 * 3 / 1.01 / 2))
    text = by(report.formatted(), "date", "acpi", "current_yield")
    assert text[day(1)] == ("$2.00", "148.5%") and text[day(4)] == (None, None)


def test_roi_reads_the_forecast_at_each_age(spark):
    forecast = spark.createDataFrame([("x", day(1), a, a / 10) for a in range(100)], "channel string, join_date date, age int, arpi double")
    cohort = spark.createDataFrame([("x", day(1), 2.0)], "channel string, join_date date, acpi double")
    row = roi.roi_at_horizons(forecast, cohort, ["channel"], (7, 30, 90)).first()
    assert (row.d7_roi, row.d30_roi, row.d90_roi) == pytest.approx((0.35, 1.5, 4.5))


def test_spine_has_every_network_on_every_date(spark, sources):
    spent = spend.daily_channel_spend(sources.ad_spend, CONFIG)
    dates = spark.createDataFrame([(day(2),), (day(9),)], "join_date date")
    assert by(spend.spend_date_spine(spent, dates), "join_date", "spend") == {day(2): 6, day(9): 0}


def test_channels_without_spend_are_left_out(plan, sources):
    kept = spend.channels_with_spend(plan.profiles, spend.daily_channel_spend(sources.ad_spend, CONFIG), CONFIG)
    assert {r.user_id for r in kept.collect()} == {"u01", "u03", "u05"}


def test_curve_per_channel(sources):
    rows = CohortPlan(sources, CONFIG, [*SEGMENT, "channel"]).fits.collect()
    assert [(r.channel, r.n_points) for r in rows] == [("facebook", 3)]


def test_cohort_fits_and_coefficients(spark):
    made = "k string, join_date date"
    points = [("s", day(1), x, 0.01 * x) for x in range(1, 6)] + [("s", day(2), x, float(x)) for x in range(1, 9)] + [("s", day(3), 1, 1.0), ("s", day(3), 2, 2.0)]
    listed = spark.createDataFrame([("s", day(d)) for d in (1, 2, 3, 4)], made)
    fits = curves.fit_cohort_curves(spark.createDataFrame(points, made + ", x int, y double"), listed, ["k"])
    rows = by(fits, "join_date", "tier", "a")
    assert rows[day(1)] == ("low_value", 20000.0) and rows[day(2)][0] == "normal"
    assert rows[day(3)] == rows[day(4)] == ("too_small", 0.0)
    table = {(r.join_date, r.component): r.value for r in curves.coefficient_table(fits, ["k"]).collect()}
    assert len(table) == 12 and table[day(1), "A"] == 20000.0 and table[day(4), "C"] == 0.0


def test_forecast_keeps_observed_cells(spark):
    fits = spark.createDataFrame([("s", day(1), "normal", 40000.0, 12.0, 0.92)], "k string, join_date date, tier string, a double, b double, c double")
    arpi = spark.createDataFrame([("s", day(1), 1, 7.0), ("s", day(1), 2, None)], "k string, join_date date, age int, arpi double")
    got = by(curves.forecast_arpi(arpi, fits, ["k"], 2), "age", "arpi", "observed")
    assert got == {0: (0.0, False), 1: (7.0, True), 2: (pytest.approx(40000 * math.exp(-12 * 0.92 ** math.log(2))), False)}
    shifted = by(curves.forecast_arpi(arpi, fits, ["k"], 2, age_shift=1), "age", "arpi")
    assert shifted == {0: 0.0, 1: 7.0, 2: pytest.approx(40000 * math.exp(-12 * 0.92 ** math.log(3)))}
    ahead = by(curves.curve_forecast(fits, ["k"], 1, 3), "age", "predicted")
    assert set(ahead) == {1, 2, 3} and ahead[1] == pytest.approx(40000 * math.exp(-12))


def test_diagnostics(spark):
    fits = spark.createDataFrame([("s", 11.0, 0.91, 8.0, 2)], "k string, b double, c double, sse double, n_points long")
    points = spark.createDataFrame([("s", 1, 3.0), ("s", 2, 5.0)], "k string, x int, y double")
    row = curves.curve_diagnostics(fits, points, ["k"], FitBounds()).first()
    assert (row.rmse, row.b_on_bound, row.c_on_bound, row.max_y) == (2.0, True, False, 5.0)


def test_one_first_touch_per_user(spark):
    touches = [install("u01", 1, source="Vungle", ts=at(1)), install("u01", 1, source="Google", ts=at(1)), install("u01", 2, source="AdColony")]
    row = profiles.first_touch_one_per_user(frames(spark, installs=touches).installs, CONFIG).collect()
    assert [(r.channel, r.n_tied) for r in row] == [("google", 2)]


def test_coverage_of_the_mean_curve(plan):
    got = by(curves.age_coverage(plan.arpi, plan.cells(), plan.keys, 97), "age", "n_cohorts", "n_reached", "n_with_value")
    assert [got[a] for a in (1, 2, 3, 4, 97)] == [(3, 3, 2), (3, 2, 2), (3, 1, 1), (3, 0, 0), (3, 0, 0)]
    assert set(got) == set(range(1, 98))


def test_milestones(plan, sources):
    got = outcomes.milestone_conversion(plan.profiles, sources.purchases, sources.guild_joins, plan.max_date, plan.keys, CONFIG)
    assert by(got, "age", "users", "payers", "guild_members") == {0: (7, 2, 0), 1: (6, 5, 0), 2: (4, 4, 0), 3: (2, 2, 0)}


def test_campaign_return(plan, sources):
    config = CONFIG.with_(roi_ages=(1, 2))
    row = outcomes.campaign_return(plan.profiles, sources.purchases, sources.ad_spend, plan.max_date, config).collect()
    assert len(row) == 1 and (row[0].installs, row[0].spend, row[0].cpi) == (3, 16, pytest.approx(16 / 3))
    # By age 1: 1 + 3 + 5 from cohorts 04-01 to 04-03; by age 2: 3 + 3 from the first two.
    assert (row[0].d1_revenue, row[0].d1_roas, row[0].d2_revenue, row[0].d2_roas) == (9, pytest.approx(9 / 11), 6, pytest.approx(6 / 8))


def test_revenue_bridge(plan, sources):
    s = sources
    days = facts.user_day_facts(plan.profiles, s.activity, s.purchases, s.guild_joins, CONFIG)
    got = by(outcomes.revenue_bridge(plan.profiles, s.activity, s.purchases, s.guild_joins, days, CONFIG), "position", "step", "net")
    assert got[1] == ("booked", 26) and got[4] == ("inactive_day", -9) and got[8] == ("modelled", 17)
    assert sum(net for _, net in (got[i] for i in range(1, 8))) == 17


def test_outlook_adds_up(plan):
    fit = plan.fits.first()
    reached = lambda k: fit.a * math.exp(-fit.b * fit.c ** math.log(k)) if k >= 1 else 0.0
    rows = outcomes.revenue_outlook(plan.fits, plan.uplift, plan.keys, CONFIG.as_of).collect()
    expected = sum(n * (reached(94 - d) - reached(4 - d)) for d, n in ((1, 2), (2, 3), (3, 3)))
    assert len(rows) == 90 and {r.n_cohorts for r in rows} == {3}
    assert sum(r.expected_net for r in rows) == pytest.approx(expected)


def test_backtest_compares_only_what_came_later(spark):
    cells = "k string, join_date date, age int, arpi double"
    new = spark.createDataFrame([("s", day(1), 1, 1.0), ("s", day(1), 2, 2.0), ("s", day(1), 3, 5.0), ("s", day(2), 3, 9.0), ("s", day(1), 4, None)], cells)
    old = spark.createDataFrame([("s", day(1), 1, 1.0)], cells)
    fits = spark.createDataFrame([("s", 3.0, 0.0, 0.9)], "k string, a double, b double, c double")
    own = spark.createDataFrame([("s", day(1), "too_small", 0.0, 0.0, 0.0)], "k string, join_date date, tier string, a double, b double, c double")
    rows = [tuple(r) for r in outcomes.forecast_backtest(new, old, fits, own, ["k"], day(2)).collect()]
    assert rows == [("s", "segment", 2, 3.5, 3.0, 1.5)]


def test_estimated_daily_users_are_exact_for_few(sources):
    exact = cohorts.daily_active_users(sources.activity, sources.countries, CONFIG, SEGMENT)
    close = approx.approx_daily_active_users(sources.activity, sources.countries, CONFIG, SEGMENT)
    assert by(close, "activity_date", "dau") == by(exact, "activity_date", "dau")
    assert close.join(exact, [*SEGMENT, "activity_date"]).count() == 4


def test_restarted_backfill_repeats_no_day(spark, sources, tmp_path):
    target = f"{tmp_path}/profiles"
    first = backfill_profiles(spark, sources, CONFIG, day(2), day(4), target).collect()
    assert {r.run_ts.day for r in first} <= {3, 4} and first
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        again = backfill_profiles(spark, sources, CONFIG, day(2), day(4), target)
        assert again.count() == len(first)
        assert spark.read.parquet(days_table(target)).count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_channels_and_segments_share_one_pass_over_activity(sources, monkeypatch):
    written = []
    monkeypatch.setattr(cohort_plan, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    plan = CohortPlan(sources, CONFIG, [*SEGMENT, "channel"])
    installs = lambda cells: sorted(r["active"] for r in cells.filter("age = 0").collect())
    assert installs(plan.cells()) == [1, 1, 1, 1, 1, 1, 1] and installs(plan.base_cells) == [1, 2, 2, 2]
    assert written.count("cohort_totals") == 1


def test_report_counts_user_days_once(sources, plan, monkeypatch):
    written = []
    monkeypatch.setattr(channel_report, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    assert ChannelReportPlan(sources, CONFIG, plan.profiles).cohorts.count() == 4
    assert written.count("cohort_totals") == 1 and "user_days" not in written


def test_days_of_a_backfill_equal_single_runs(spark, sources):
    # Made up: u08 joined on the 2nd, until a row of the 4th names an earlier day.
    late = [*act("u08", 2, [0, 1]), (day(4), "u08", day(1), "US", "iOS", at(4))]
    s = replace(sources, activity=sources.activity.unionByName(frames(spark, activity=late).activity))
    days = [day(2), day(3), day(4)]
    together = BackfillPlan(s, CONFIG, days)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    for d in days:
        alone = CohortPlan(as_of_view(s, d), CONFIG.with_(as_of=d))
        for both in ((together.uplift, alone.uplift), (together.mean_curve, alone.mean_curve)):
            assert rows(both[0].filter(F.col("as_of") == F.lit(d)).drop("as_of")) == rows(both[1])
