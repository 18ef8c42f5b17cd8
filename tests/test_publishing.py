"""Sinks: the profiles table is appended to, the channel report replaced. Order and labels of published tables."""

import datetime as dt
import os
import tempfile
import time

import pytest

from cohortlift.config import LtvConfig
from cohortlift.plans import jobs
from tests.helpers import data_dir


@pytest.fixture
def new_york():
    """The process runs in another time zone than the session."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ["TZ"] = before or "UTC"
    time.tzset()


def test_profiles_append_and_return_the_rows_of_the_run(spark, new_york):
    source = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="profiles-") + "/table"
    first = LtvConfig(run_ts=dt.datetime(2024, 4, 30, 6, tzinfo=dt.timezone.utc))
    one = jobs.ltv_profiles(spark, source, first, target).collect()
    assert one and all(r["channel"] == "No Channel" and r["a"] == 40000.0 for r in one)
    assert all(r["equation"].startswith("40000*exp(-") and r["equation"].endswith("^log(x))") for r in one)
    # The same moment again, then a time that names no zone and so is UTC.
    again = jobs.ltv_profiles(spark, source, first, target)
    later = jobs.ltv_profiles(spark, source, first.with_(run_ts=dt.datetime(2024, 4, 30, 7)), target)
    assert again.count() == later.count() == len(one)
    assert [r[0] for r in later.selectExpr("unix_seconds(run_ts)").distinct().collect()] == [1714460400]
    table = spark.read.parquet(target)
    assert {r["count"] for r in table.groupBy("country", "platform").count().collect()} == {3}
    assert table.select("run_ts").distinct().count() == 2


def test_report_is_replaced_and_lists_the_newest_day_first(spark):
    target = tempfile.mkdtemp(prefix="report-") + "/report"
    a = jobs.channel_report(spark, data_dir("sf0.01"), LtvConfig(), target).count()
    rows = jobs.channel_report(spark, data_dir("sf0.01"), LtvConfig(), target).collect()
    assert a == len(rows) == spark.read.parquet(target).count()
    assert len({r["date"] for r in rows}) > 1
    assert rows == sorted(rows, key=lambda r: (-r["date"].toordinal(), r["channel_name"]))


def test_wide_triangle_is_labelled_and_ordered_by_cohort(spark):
    rows = jobs.retention_triangle_wide(spark, data_dir("sf0.01")).collect()
    assert rows == sorted(rows, key=lambda r: (r["join_date"], r["country_name"], r["platform"]))
    labels = {(r["country_name"], r["platform"]): r["label"] for r in rows}
    assert labels["United States", "iOS"] == "US_iOS"
    assert labels["Germany", "Android"] == "DE_Android"
