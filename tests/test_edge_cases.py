"""Edge cases of the cohort model on small made-up inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.operators import cohorts, profiles, spend
from cohortlift.plans.cohort_plan import CohortPlan
from tests.fixtures import act, at, buy, day, frames, install

CONFIG = LtvConfig(as_of=dt.date(2024, 4, 20))
US = [("us", "United States"), ("de", "Germany"), ("DE", "Germany")]


def _profiles(spark, **tables):
    s = frames(spark, countries=tables.pop("countries", US), **tables)
    return {r["user_id"]: r for r in profiles.user_profiles(s.activity, s.countries, s.installs, CONFIG).collect()}


def test_window_bounds_and_returning_users(spark):
    start = CONFIG.as_of - dt.timedelta(days=97)
    rows = [
        (start, "edge_in", start, "US", "iOS", at(1)),
        (start - dt.timedelta(days=1), "edge_out", start - dt.timedelta(days=1), "US", "iOS", at(1)),
        # joined long ago, reinstalled recently: not a new user
        (day(1) - dt.timedelta(days=200), "returning", day(1) - dt.timedelta(days=200), "US", "iOS", at(1)),
        (day(5), "returning", day(5), "US", "iOS", at(5)),
        # no row on the earliest join day
        (day(6), "no_install_row", day(4), "US", "iOS", at(6)),
    ]
    got = _profiles(spark, activity=rows)
    assert set(got) == {"edge_in"}


def test_install_day_choice_and_lookup(spark):
    rows = (
        act("two_platforms", 2, [0], platform="iOS")
        + act("two_platforms", 2, [0], platform="Android")
        + act("lower_code", 2, [0], code="us")
        + act("unknown_code", 2, [0], code="ZZ")
        + act("german", 2, [0], code="DE")
    )
    got = _profiles(spark, activity=rows)
    assert got["two_platforms"]["platform"] == "Android"
    assert "lower_code" not in got and "unknown_code" not in got
    # two lookup codes differing only in case name one country: still one profile row
    assert got["german"]["country_name"] == "Germany"


def test_invalid_touches_leave_users_organic(spark):
    rows = act("short", 2, [0]) + act("other_app", 2, [0]) + act("reengaged", 2, [0]) + act("ok_user", 2, [0])
    touches = [
        install("sh", 2),  # two characters: not a user id
        install("other_app", 2, app="com.example.other"),
        install("reengaged", 2, attribution="Re-engagement"),
        install("ok_user", 2, attribution="install"),  # case matters
    ]
    got = _profiles(spark, activity=rows, installs=touches)
    assert {u: r["channel"] for u, r in got.items()} == {
        "short": "organic",
        "other_app": "organic",
        "reengaged": "organic",
        "ok_user": "organic",
    }


def test_channel_rules(spark):
    users = ["a_user", "b_user", "c_user", "d_user"]
    rows = [r for u in users for r in act(u, 2, [0])]
    touches = [
        install("a_user", 2, source="Google_Vungle"),
        install("b_user", 2, source="APPLIFIER x"),
        install("c_user", 2, source="NewNet"),
        install("d_user", 2, source=None),
    ]
    got = _profiles(spark, activity=rows, installs=touches)
    assert [got[u]["channel"] for u in users] == ["vungle", "unity ads", "newnet", "organic"]


def _curve_at(spark, config, cohort, **tables):
    s = frames(spark, countries=US, **tables)
    plan = CohortPlan(s, config)
    return {r["age"]: r for r in plan.cells().filter(F.col("join_date") == F.lit(cohort)).collect()}


def test_tied_touches_multiply_revenue_unless_broken(spark):
    rows = act("tied_user", 2, [0, 1]) + act("later", 3, [0])
    ts = at(2, 1)
    touches = [install("tied_user", 2, ts=ts, campaign="c1"), install("tied_user", 2, ts=ts, campaign="c2")]
    buys = [buy(1, "tied_user", 3, 1.50)]
    kept = _curve_at(spark, CONFIG, day(2), activity=rows, installs=touches, purchases=buys)
    assert kept[1]["paid_rev"] == Decimal("3.00")
    assert kept[1]["active"] == 1
    one = _curve_at(spark, CONFIG.with_(ties="first"), day(2), activity=rows, installs=touches, purchases=buys)
    assert one[1]["paid_rev"] == Decimal("1.50")


def test_revenue_ages_fold_and_cap(spark):
    config = LtvConfig(as_of=dt.date(2024, 7, 15))
    join = dt.date(2024, 4, 10)

    def row(offset):
        d = join + dt.timedelta(days=offset)
        return (d, "ager", join, "US", "iOS", dt.datetime.combine(d, dt.time(12), tzinfo=dt.timezone.utc))

    def pay(pid, offset, net):
        d = join + dt.timedelta(days=offset)
        return (pid, dt.datetime.combine(d, dt.time(12), tzinfo=dt.timezone.utc), "ager", Decimal(net), Decimal(net))

    rows = [row(-1), row(0), row(90), row(91)]
    buys = [pay(1, -1, "1.00"), pay(2, 90, "2.00"), pay(3, 91, "4.00")]
    cells = _curve_at(spark, config, join, activity=rows, purchases=buys)
    assert cells[0]["org_rev"] == Decimal("1.00")  # age -1 counts from age 0
    assert cells[89]["org_rev"] == Decimal("1.00")
    assert cells[90]["org_rev"] == Decimal("3.00")  # age 90 counts
    assert cells[91]["org_rev"] == Decimal("3.00")  # age 91 never does
    assert cells[92]["org_rev"] is None  # the cohort has not reached age 92
    assert cells[91]["active"] == 0 and cells[90]["active"] == 1


def test_daily_active_users_follow_the_activity_row(spark):
    rows = act("mover", 2, [0]) + [(day(3), "mover", day(2), "DE", "iOS", at(3))]
    s = frames(spark, activity=rows, countries=US)
    dau = {(r["country_name"], r["activity_date"]): r["dau"] for r in cohorts.daily_active_users(s.activity, s.countries, CONFIG, ["country_name", "platform"]).collect()}
    assert dau == {("United States", day(2)): 1, ("Germany", day(3)): 1}


def test_spend_dedup_and_aliases(spark):
    rows = [
        (day(2), "camp", "supersonic", "Android", Decimal("5.00"), "com.example.tidewalk"),
        (day(2), "camp", "supersonic", "Android", Decimal("5.00"), "com.example.tidewalk"),
        (day(2), "camp", "applifier", "iOS", None, "com.example.tidewalk"),
        (day(2), "camp", "facebook", "iOS", Decimal("7.00"), "com.example.other"),
    ]
    s = frames(spark, ad_spend=rows)
    got = {(r["spend_date"], r["ad_network"]): r["spend"] for r in spend.daily_channel_spend(s.ad_spend, CONFIG).collect()}
    assert got == {(day(2), "ironsource"): Decimal("5.00"), (day(2), "unity ads"): Decimal("0.00")}


def test_segment_alone_equals_segment_in_full_run(spark):
    rows = act("us_user", 2, [0, 1]) + act("us_two", 3, [0]) + act("de_user", 2, [0, 2], code="DE") + act("de_two", 3, [0], code="DE")
    s = frames(spark, activity=rows, countries=US)
    full = CohortPlan(s, CONFIG).cells().filter(F.col("country_name") == "Germany")
    alone = CohortPlan(s, CONFIG.with_(markets=("Germany",))).cells()
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, alone.collect()))
