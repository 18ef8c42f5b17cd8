"""Small hand-made inputs with known answers (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortlift.sources.readers import Sources
from cohortlift.sources.schemas import SCHEMAS

APP = "com.example.tidewalk"
UTC = dt.timezone.utc


def day(d: int) -> dt.date:
    return dt.date(2024, 4, d)


def at(d: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 4, d, hour, tzinfo=UTC)


def frames(spark, activity=(), countries=(), installs=(), purchases=(), guild_joins=(), ad_spend=()) -> Sources:
    def mk(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Sources(
        activity=mk("activity", activity),
        countries=mk("countries", countries),
        installs=mk("installs", installs),
        purchases=mk("purchases", purchases),
        guild_joins=mk("guild_joins", guild_joins),
        ad_spend=mk("ad_spend", ad_spend),
    )


def act(user, join, ages, code="US", platform="iOS"):
    return [(day(join + a), user, day(join), code, platform, at(join + a)) for a in ages]


def install(user, d, source="Facebook Ads", app=APP, attribution="Install", ts=None, campaign="c1"):
    return (user, ts or at(d, 1), app, attribution, source, "nid", "gid", campaign, "pub", "cre", "ios")


def buy(pid, user, d, net):
    return (pid, at(d), user, Decimal(str(net)), Decimal(str(net)))


def golden(spark) -> Sources:
    """Seven users of one segment (US / iOS), as-of day 2024-04-04.

    user  joined  channel  active at ages  net purchases
    u01   04-01   paid     0 1 2 3         1.00 age 0, 2.00 age 2
    u02   04-01   organic  0 1             4.00 age 1, 9.00 age 3 (no activity that day: lost)
    u03   04-02   paid     0 1 2           3.00 age 1
    u04   04-02   organic  0 1             2.00 age 0
    u05   04-03   paid     0 1             5.00 age 1
    u06   04-03   organic  0               -
    u07   04-04   organic  0               -
    """
    activity = (
        act("u01", 1, [0, 1, 2, 3])
        + act("u02", 1, [0, 1])
        + act("u03", 2, [0, 1, 2])
        + act("u04", 2, [0, 1])
        + act("u05", 3, [0, 1])
        + act("u06", 3, [0])
        + act("u07", 4, [0])
    )
    purchases = [
        buy(1, "u01", 1, 1.00),
        buy(2, "u01", 3, 2.00),
        buy(3, "u02", 2, 4.00),
        buy(4, "u02", 4, 9.00),
        buy(5, "u03", 3, 3.00),
        buy(6, "u04", 2, 2.00),
        buy(7, "u05", 4, 5.00),
    ]
    installs = [install("u01", 1), install("u03", 2), install("u05", 3)]
    return frames(
        spark,
        activity=activity,
        countries=[("us", "United States")],
        installs=installs,
        purchases=purchases,
    )
