"""How many players are active, and where each week's players come from.

A segment is taken from the activity row itself, so a player active in two
segments counts in both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.functions.numeric import safe_divide
from cohortlift.operators.lookups import country_lookup_join

WEEK, MONTH = 7, 30


def _segment_rows(activity: DataFrame, countries: DataFrame, keys: list[str]) -> DataFrame:
    return country_lookup_join(activity, countries).dropna(subset=keys)


def _active_days(rows: DataFrame, keys: list[str], start: dt.date, last: dt.date) -> DataFrame:
    """Each player's active days per segment, with the player's next one as ``following``.

    A player's days cross the network in one row, as bits of numbers that hold 64 days each.
    """
    place = F.datediff("activity_date", F.lit(start))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)))
    blocks = range(0, (last - start).days + 1, 64)
    players = rows.groupBy(*keys, "user_id").agg(*(F.bit_or(F.when(place.between(b, b + 63), bit)).alias(f"from_{b}") for b in blocks))

    def places(block: int) -> Column:
        return F.filter(F.sequence(F.lit(block), F.lit(block + 63)), lambda p: F.getbit(f"from_{block}", p - block) == 1)

    in_order = players.select(*keys, F.concat(*map(places, blocks)).alias("places"))
    days = in_order.select(*keys, "places", F.posexplode("places").alias("n", "place"))
    day = lambda place: F.date_add(F.lit(start), place)
    return days.select(*keys, day(F.col("place")).alias("activity_date"), day(F.get("places", F.col("n") + 1)).alias("following"))


def rolling_active_users(activity: DataFrame, countries: DataFrame, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Distinct players per segment active on each day, in the 7 and in the 30 days up to it.

    An active day counts towards the windows that end on it and on the days
    after, until the player's next active day takes over. So each active day
    adds one to the running count on its own date and takes it off again at
    the end of the window or on the next active day, whichever comes first;
    no day is copied into the windows that hold it.
    """
    start = first - dt.timedelta(days=MONTH - 1)
    seen = activity.filter(F.col("activity_date").between(F.lit(start), F.lit(last)))
    days = _active_days(_segment_rows(seen, countries, keys), keys, start, last)
    sizes = {"dau": 1, "wau": WEEK, "mau": MONTH}
    change = lambda day, **by: F.struct(day.alias("day"), *(F.lit(by.get(k, 0)).alias(k) for k in sizes))
    begins = change(F.col("activity_date"), dau=1, wau=1, mau=1)
    ends = [change(F.least(F.date_add("activity_date", n), "following"), **{name: -1}) for name, n in sizes.items()]
    changes = days.select(*keys, F.inline(F.array(begins, *ends))).filter(F.col("day") <= F.lit(last))
    per_day = changes.groupBy(*keys, F.greatest("day", F.lit(first)).alias("day")).agg(*(F.sum(k).alias(k) for k in sizes))
    # Counts hold until the next day on which one changes.
    by_day = Window.partitionBy(*keys).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.select(*keys, "day", until.alias("until"), *(F.sum(k).over(so_far).alias(k) for k in sizes))
        .filter("mau > 0")
        .select(*keys, F.explode(F.sequence("day", "until")).alias("day"), *sizes)
        .withColumn("stickiness", safe_divide(F.col("dau"), F.col("mau")))
    )


def weekly_player_flow(activity: DataFrame, countries: DataFrame, keys: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Active players per segment and week: new, retained from the week before, or returned; and those who lapsed.

    Weeks are runs of 7 days from ``first``; days after the last whole week
    are left out. A player's weeks, 62 at most, are the bits of one number, the
    week before the first included, so players with equal weeks are counted together.
    """
    weeks = ((last - first).days + 1) // WEEK
    rows = _segment_rows(activity.filter(F.col("activity_date") < F.lit(first + dt.timedelta(days=WEEK * weeks))), countries, keys)
    week = F.floor(F.datediff("activity_date", F.lit(first)) / WEEK).cast("int")
    bit = F.when(week >= -1, F.call_function("shiftleft", F.lit(1).cast("bigint"), week + 1)).otherwise(0)
    players = rows.groupBy(*keys, "user_id").agg(F.bit_or(bit).alias("weeks"), F.min(week).alias("joined"))
    alike = players.groupBy(*keys, "weeks", F.greatest("joined", F.lit(-1)).alias("joined")).agg(F.count("*").alias("n"))
    each = alike.select("*", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    now, before = (F.getbit("weeks", F.col("week") + k) == 1 for k in (1, 0))
    new = F.col("joined") == F.col("week")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return (
        each.groupBy(*keys, F.date_add(F.lit(first), F.col("week") * WEEK).alias("week_start"))
        .agg(
            count(now).alias("active"),
            count(new).alias("new_players"),
            count(now & before).alias("retained"),
            count(now & ~before & ~new).alias("returned"),
            count(before & ~now).alias("lapsed"),
        )
        .filter("active > 0 or lapsed > 0")
    )
