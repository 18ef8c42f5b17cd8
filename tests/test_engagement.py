"""Running counts of active players against sets of players counted day by day (all rows are made up for the tests)."""

import datetime as dt
import random

from cohortlift.operators.engagement import rolling_active_users

FIRST, LAST = dt.date(2024, 1, 24), dt.date(2024, 4, 30)
SEGMENT = ["country_name", "platform"]
COLUMNS = "activity_date date, user_id string, join_date date, country_code string, platform string"


def played(rng):
    """Rows of a few players with long breaks, some of them repeated, without an id or outside every segment."""
    rows = []
    for user in ("u1", "u2", "u3", None):
        day = FIRST - dt.timedelta(days=40)
        while day <= LAST + dt.timedelta(days=5):
            rows += [(day, user, day, rng.choice(["US", "DE", "us", None]), rng.choice(["iOS", "iOS", None]))] * rng.randint(1, 2)
            day += dt.timedelta(days=rng.choice([1, 1, 2, 6, 7, 8, 29, 30, 31]))
    return rows


def test_counts_equal_sets_of_players(spark):
    rows = played(random.Random(3))
    names = {"US": "United States", "DE": "Germany"}
    countries = spark.createDataFrame([(c.lower(), n) for c, n in names.items()], "country_code string, country_name string")
    got = rolling_active_users(spark.createDataFrame(rows, COLUMNS), countries, SEGMENT, FIRST, LAST).collect()

    expected = {}
    for n in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=n)
        for code, name in names.items():
            seen = lambda size: len({u for d, u, _, c, p in rows if c == code and p and 0 <= (day - d).days < size})
            if seen(30):
                expected[name, "iOS", day] = (seen(1), seen(7), seen(30), seen(1) / seen(30))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(got) == len(expected)


def test_no_activity_gives_no_rows(spark):
    countries = spark.createDataFrame([("us", "United States")], "country_code string, country_name string")
    assert rolling_active_users(spark.createDataFrame([], COLUMNS), countries, SEGMENT, FIRST, LAST).count() == 0


def test_activity_is_read_once_and_sent_by_player_once(spark, tmp_path):
    spark.createDataFrame(played(random.Random(3)), COLUMNS).write.parquet(str(tmp_path / "activity"))
    countries = spark.createDataFrame([("us", "United States")], "country_code string, country_name string")
    found = rolling_active_users(spark.read.parquet(str(tmp_path / "activity")), countries, SEGMENT, FIRST, LAST)
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_player = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "user_id" in line]
    assert plan.count("FileScan parquet") == 1 and len(by_player) == 1
