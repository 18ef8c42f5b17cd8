"""The compact activity table against one count over all rows (all rows are made up for the tests)."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cohortlift.plans import jobs
from cohortlift.plans.storage import shared_dir
from cohortlift.sources.activity_store import KEYS, _rows_to_merge, merge_deliveries, read_activity_store
from cohortlift.sources.readers import Sources
from cohortlift.sources.schemas import SCHEMAS


def delivered(spark):
    rng, rows = random.Random(8), []
    for _ in range(300):
        played = rng.randint(1, 6)
        received = dt.datetime(2024, 4, rng.randint(played, 7), rng.randint(0, 23), tzinfo=dt.timezone.utc)
        code, platform = rng.choice(["US", "us", None]), rng.choice(["iOS", None])
        rows.append((dt.date(2024, 4, played), f"u{rng.randint(1, 9)}", dt.date(2024, 4, 1), code, platform, received))
    return spark.createDataFrame(rows, SCHEMAS["activity"])


def stored(spark, store):
    return sorted(map(tuple, read_activity_store(spark, store).collect()), key=str)


def test_any_order_and_repeats_give_the_same_table(spark, tmp_path):
    activity = delivered(spark)
    counted = activity.groupBy(*KEYS).agg({"*": "count"}).withColumnRenamed("count(1)", "n")
    times = activity.groupBy(*KEYS).agg({"received_at": "min"}), activity.groupBy(*KEYS).agg({"received_at": "max"})
    same = lambda frame: {tuple(r)[:5]: tuple(r)[5] for r in frame.collect()}
    n, first, last = same(counted), *map(same, times)
    expected = sorted(((*k, n[k], first[k], last[k]) for k in n), key=str)

    store, day = str(tmp_path / "store"), lambda d: dt.date(2024, 4, d)
    assert stored(spark, store) == []
    for a, b in ((3, 4), (7, 7), (1, 2), (7, 7), (1, 7)):
        merge_deliveries(activity, store, day(a), day(b))
    assert stored(spark, store) == expected
    merge_deliveries(activity, store, day(1), day(7))
    assert stored(spark, store) == expected


def test_a_merge_that_failed_halfway_is_not_seen_and_can_be_repeated(spark, tmp_path, monkeypatch):
    activity, store = delivered(spark), str(tmp_path / "store")
    merge_deliveries(activity, store, dt.date(2024, 4, 1), dt.date(2024, 4, 5))
    before = stored(spark, store)

    def fail(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", fail)
        try:
            merge_deliveries(activity, store, dt.date(2024, 4, 6), dt.date(2024, 4, 7))
        except OSError:
            pass
    assert stored(spark, store) == before
    merge_deliveries(activity, store, dt.date(2024, 4, 6), dt.date(2024, 4, 7))
    assert sum(r[5] for r in stored(spark, store)) == 300


def test_a_merge_writes_no_second_copy_of_the_delivery(spark, tmp_path):
    shared = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(shared))
    merge_deliveries(delivered(spark), str(tmp_path / "store"), dt.date(2024, 4, 1), dt.date(2024, 4, 7))
    assert set(os.listdir(shared)) == before


def test_an_update_looks_through_all_rows_once_and_then_once_for_each_merge(spark, tmp_path, monkeypatch):
    activity, read = delivered(spark), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda day: read.add(1) or day, "date").asNondeterministic()
    monkeypatch.setattr(jobs, "load_sources", lambda *_: Sources(activity=activity.withColumn("activity_date", counted("activity_date"))))
    jobs.activity_store_update(spark, "", str(tmp_path / "store"), daily=3)
    assert read.value == 300 * (1 + 4)
    assert sum(r[5] for r in stored(spark, str(tmp_path / "store"))) == 300


def test_a_merge_skips_files_of_other_days(spark, tmp_path):
    delivered(spark).write.parquet(str(tmp_path / "activity"))
    rows = _rows_to_merge(spark.read.parquet(str(tmp_path / "activity")), [dt.date(2024, 4, 5), dt.date(2024, 4, 3)], {dt.date(2024, 4, 4)})
    pushed = rows._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(received_at,2024-04-03" in pushed and "LessThan(received" in pushed
    assert {r["received_at"].day for r in rows.collect()} == {3, 5}


def test_rows_without_a_time_of_receipt_or_a_date_are_left_out(spark, tmp_path):
    day, noon = dt.date(2024, 4, 1), dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(day, "u1", day, None, None, noon), (day, "u1", day, None, None, noon), (day, "u2", day, "US", "iOS", None), (None, "u3", day, "US", "iOS", noon)]
    merge_deliveries(spark.createDataFrame(rows, "activity_date date, user_id string, join_date date, country_code string, platform string, received_at timestamp"), str(tmp_path / "store"), day, day)
    assert [(r[1], r[5]) for r in stored(spark, str(tmp_path / "store"))] == [("u1", 2)]
