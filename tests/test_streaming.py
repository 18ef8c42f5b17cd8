"""Late rows count, whatever the batches before them held, and stored batches are folded without loss."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from cohortlift.config import DEFAULT_CONFIG, LtvConfig
from cohortlift.operators import cohorts
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.sources.schemas import SCHEMAS
from cohortlift.streaming import common, retention
from cohortlift.streaming.common import read_stored
from cohortlift.streaming.daily_active_users import INCREMENT_SCHEMA, read_daily_active_users, start_daily_active_users
from cohortlift.streaming.daily_user_revenue import added_up, read_daily_user_revenue, revenue_increment
from cohortlift.streaming.retention import read_retention_triangle, start_activity_store
from tests.fixtures import act, frames, install


def test_row_of_eleven_days_ago_counts(spark, tmp_path):
    countries = spark.createDataFrame([("us", "United States")], "country_code string, country_name string")
    days = [dt.date(2024, 4, 12), dt.date(2024, 4, 1), dt.date(2024, 4, 1)]
    for k, day in enumerate(days):
        row = {"activity_date": day, "user_id": "1", "join_date": day, "country_code": "US", "platform": "iOS", "received_at": dt.datetime(2024, 4, 12, 0, 10 * k)}
        rows = spark.createDataFrame([tuple(row[f.name] for f in SCHEMAS["activity"].fields)], SCHEMAS["activity"])
        rows.write.mode("append").parquet(str(tmp_path / "feed"))
        query = start_daily_active_users(spark, str(tmp_path / "feed"), countries, str(tmp_path / "out"), str(tmp_path / "state"), DEFAULT_CONFIG)
        query.awaitTermination()
    got = {r.activity_date: r.dau for r in read_daily_active_users(spark, str(tmp_path / "out")).collect()}
    assert got == {days[0]: 1, days[1]: 1}


def test_folded_batches_add_up_and_repeats_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "FOLDED", 2)
    target = str(tmp_path / "out")

    def store(k):
        bought = spark.createDataFrame(
            [("u1", dt.datetime(2024, 4, 1, 12), Decimal(k), None), (f"u{k}", dt.datetime(2024, 4, 2, 12), Decimal(1), Decimal(1))],
            "user_id string, purchase_ts timestamp, gross decimal(18,2), net decimal(18,2)",
        )
        common.store_increment(revenue_increment(bought), k, target, added_up)

    def totals():
        return {(r.user_id, r.purchase_date.day): (r.gross, r.net, r.n_rows) for r in read_daily_user_revenue(spark, target).collect()}

    assert totals() == {}
    for k in range(11):
        store(k)
        store(k)  # as after a stop between the write and Spark's own note of it
        assert totals() == {("u1", 1): (sum(range(k + 1)), None, k + 1)} | {(f"u{i}", 2): (1, 1, 1) for i in range(k + 1)}
    store(3)
    assert totals()["u1", 1] == (55, None, 11)
    tables = [name for level in os.listdir(target) if level != "state" for name in os.listdir(f"{target}/{level}")]
    assert len(tables) <= 4 * 4


def test_a_batch_that_fails_while_folding_is_run_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "FOLDED", 2)
    target, days = str(tmp_path / "out"), spark.range(4).selectExpr("id as day")

    def fail(_):
        raise OSError("lost the connection")

    read = lambda: sorted(r.day for r in common.read_stored(spark, target, days.schema).collect())
    common.store_increment(days.where("day = 0"), 0, target, lambda rows: rows.distinct())
    with pytest.raises(OSError):
        common.store_increment(days.where("day = 1"), 1, target, fail)
    assert read() == [0]
    common.store_increment(days.where("day = 1"), 1, target, lambda rows: rows.distinct())
    assert read() == [0, 1]


def test_a_users_days_are_stored_in_one_row(spark, tmp_path):
    feed, target = f"{tmp_path}/feed", f"{tmp_path}/out"
    s = frames(spark, activity=act("u1", 2, [0, 1, 2, 5]), countries=[("US", "United States")])
    s.activity.write.parquet(feed)
    start_daily_active_users(spark, feed, s.countries, target, f"{tmp_path}/checkpoint", LtvConfig()).awaitTermination()
    assert read_stored(spark, target, INCREMENT_SCHEMA).count() == 1
    assert sorted(r["activity_date"].day for r in read_daily_active_users(spark, target).collect()) == [2, 3, 4, 7]


def test_activity_is_stored_in_one_row_per_user_and_place(spark, tmp_path):
    feed, target = f"{tmp_path}/feed", f"{tmp_path}/out"
    s = frames(spark, activity=act("u1", 2, [0, 1, 2, 5]), countries=[("US", "United States")], installs=[])
    s.activity.write.parquet(feed)
    start_activity_store(spark, feed, target, f"{tmp_path}/checkpoint").awaitTermination()
    assert read_stored(spark, target, retention.INCREMENT_SCHEMA).count() == 1
    triangle = read_retention_triangle(spark, target, s.countries, s.installs, LtvConfig())
    assert sorted(r["age"] for r in triangle.collect() if r["active"]) == [0, 1, 2, 5]


def test_triangle_of_the_stream_equals_that_of_the_tables_and_computes_nothing_else(spark, tmp_path):
    feed, target, countries = f"{tmp_path}/feed", f"{tmp_path}/out", [("us", "United States"), ("de", None)]
    played = act("u1", 2, [0, 1, 5]) * 2 + act("u2", 2, [0, 3], code=None) + act("u3", 3, [0, 2], platform=None) + act("u4", 3, [1]) + act("u5", 3, [0, 4]) + act("u6", 4, [0], code="DE")
    s = frames(spark, activity=played, countries=countries, installs=[install("u1", 2), install("u1", 2), install(None, 2), install("u5", 3, source=None)])
    s.activity.write.parquet(feed)
    start_activity_store(spark, feed, target, f"{tmp_path}/checkpoint").awaitTermination()
    triangle = read_retention_triangle(spark, target, s.countries, s.installs, LtvConfig())

    s.purchases = s.guild_joins = s.ad_spend = None
    plan = CohortPlan(s, LtvConfig())
    expected = cohorts.retention_triangle(plan.cells(), plan.keys)
    assert triangle.dtypes == expected.dtypes and sorted(triangle.collect()) == sorted(expected.collect())
    assert sum(r["active"] for r in triangle.collect()) == 5
    # Retention needs neither sums of revenue nor the latest day of all activity.
    text = triangle._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text and "ubquery" not in text
