"""The user-day grain: each profiled user's active days with age and revenue.

Activity is reduced to the days of each user before it is joined to anything,
one bit per day, so its rows cross the network once.  Revenue is summed per
user and UTC day, which fixes the grain.  All joins are by user, and days
become rows after the last of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.plans.storage import materialize
from cohortlift.sources.readers import utc_date


def max_activity_date(activity: DataFrame) -> DataFrame:
    """One row: the latest activity date of the whole table (every cohort's maturity cut-off)."""
    return activity.agg(F.max("activity_date").alias("max_date"))


def installed_user_days(activity: DataFrame) -> DataFrame:
    """Distinct active days of users who have at least one install-day row."""
    installed = activity.filter(F.col("activity_date") == F.col("join_date")).select("user_id")
    days = activity.select("user_id", "activity_date").distinct()
    return days.join(installed.distinct(), "user_id", "left_semi")


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) pairs."""
    return activity.select("user_id", "activity_date").distinct()


def day_blocks(activity: DataFrame, *keys: str) -> DataFrame:
    """Active days of each user (and ``keys``) as ``bits``, one bit per day, in blocks of 64 days counted from 1970-01-01."""
    return activity.filter(F.col("activity_date").isNotNull()).groupBy(*keys, "user_id", day_block("activity_date").alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, pmod(unix_date(activity_date), 64))")).alias("bits")
    )


def merged_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks of ``day_blocks`` made from several parts of the activity, as if made from all of it at once."""
    return blocks.groupBy(*[c for c in blocks.columns if c != "bits"]).agg(F.bit_or("bits").alias("bits"))


def day_block(date: str) -> Column:
    """Number of the block of 64 days that holds a date."""
    return F.floor(F.unix_date(date) / 64).cast("int")


def with_days(blocks: DataFrame) -> DataFrame:
    """A row for each ``activity_date`` in the blocks of ``day_blocks``."""
    places = blocks.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter(F.getbit("bits", "place") == 1)
    return places.withColumn("activity_date", F.date_from_unix_date(F.col("block") * 64 + F.col("place"))).drop("block", "bits", "place")


def revenue_by_day(revenue: DataFrame, *measures: str) -> DataFrame:
    """One row per user: ``bought``, the measures of each of the user's ``purchase_date`` days."""
    return revenue.filter(F.col("purchase_date").isNotNull()).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("purchase_date", F.struct(*measures)))).alias("bought")
    )


def first_purchase_date(purchases: DataFrame) -> DataFrame:
    """UTC date of each buyer's earliest purchase, refunds and zero-value rows included."""
    return purchases.groupBy("user_id").agg(utc_date(F.min("purchase_ts")).alias("first_purchase_date"))


def daily_user_revenue(purchases: DataFrame) -> DataFrame:
    """Exact gross and net totals per user and UTC day; every row counts, NULLs are skipped."""
    return purchases.groupBy("user_id", utc_date(F.col("purchase_ts")).alias("purchase_date")).agg(
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def guild_multiplicity(guild_joins: DataFrame) -> DataFrame:
    """Guild rows per user; every fact row is repeated once per guild row of its user."""
    return guild_joins.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_guild_rows"))


def user_day_facts(
    profiles: DataFrame,
    activity: DataFrame,
    purchases: DataFrame,
    guild_joins: DataFrame,
    config: LtvConfig,
) -> DataFrame:
    """One row per profile row, active day of the user and guild row of the user.

    age = activity_date - join_date; rows beyond ``config.max_age`` are not
    kept.  Revenue is the user's total on that UTC day (NULL if none); a
    purchase on a day without activity is not counted.  Ages of the first
    purchase and of the guild join are NULL when absent.  Tied first touches
    and repeated guild rows repeat the user's days, as in the profile table.
    """
    tmax = max_activity_date(activity)
    facts = (
        profiles.filter(F.col("join_date") <= tmax.scalar())
        .join(first_purchase_date(purchases), "user_id", "left")
        .join(revenue_by_day(daily_user_revenue(purchases), "gross", "net"), "user_id", "left")
        .join(guild_joins.select("user_id", "guild_join_date"), "user_id", "left")
        .join(day_blocks(activity), "user_id")
    )
    facts = (
        with_days(facts)
        .withColumn("age", F.datediff("activity_date", "join_date"))
        .filter(F.col("age") <= config.max_age)
        .withColumn("bought", F.col("bought")[F.col("activity_date")])
    )
    return facts.select(
        "user_id",
        "join_date",
        "country_name",
        "platform",
        "channel",
        "campaign_name",
        "activity_date",
        F.col("age").cast("int").alias("age"),
        F.datediff("first_purchase_date", "join_date").cast("int").alias("purchase_age"),
        F.datediff("guild_join_date", "join_date").cast("int").alias("guild_age"),
        "bought.gross",
        "bought.net",
    )


def profile_units(profiles: DataFrame, keys: list[str], guild_joins: DataFrame | None) -> DataFrame:
    """One row per user and key values, with the multiplicities of the fact table.

    A user's fact rows repeat once per profile row (tied first touches) and
    once per guild row.  Instead of materialising those repeats, each unit
    carries ``org_weight`` and ``paid_weight``: how many organic and paid
    fact rows each of its active days stands for.  With segment keys only,
    a unit is a user; with channel among the keys, a unit is a user's
    channel, so a user tied between two channels counts in both.
    """
    group = ["user_id", "join_date", *[k for k in keys if k not in ("user_id", "join_date")]]
    units = profiles.groupBy(*group).agg(
        F.count(F.when(F.col("channel") == "organic", 1)).alias("n_org_rows"),
        F.count(F.when(F.col("channel") != "organic", 1)).alias("n_paid_rows"),
    )
    if guild_joins is not None:
        units = units.join(guild_multiplicity(guild_joins), "user_id", "left")
        mult = F.coalesce(F.col("n_guild_rows"), F.lit(1))
    else:
        mult = F.lit(1)
    return units.select(
        *group,
        (F.col("n_org_rows") * mult).alias("org_weight"),
        (F.col("n_paid_rows") * mult).alias("paid_weight"),
    )


def with_pooled_units(units: DataFrame, keys: list[str]) -> DataFrame:
    """``units`` and, marked ``pooled``, one unit per user for the coarser ``keys``, so that one pass over activity serves both."""
    group = ["user_id", "join_date", *keys]
    pooled = units.groupBy(*group).agg(*[F.sum(w).alias(w) for w in ("org_weight", "paid_weight")])
    return units.withColumn("pooled", F.lit(False)).unionByName(pooled.withColumn("pooled", F.lit(True)), allowMissingColumns=True)


def unit_days(
    units: DataFrame,
    activity: DataFrame,
    purchases: DataFrame | None,
    config: LtvConfig,
) -> DataFrame:
    """Units joined to their distinct active days (age <= max_age) and that day's net revenue.

    Days before the cohort window are left out unless the user bought
    something on them.
    """
    inside = F.col("activity_date") >= F.lit(config.window_start)
    blocks = day_blocks(activity.filter(inside))
    if purchases is not None:
        # Both are read twice below. Revenue is summed for the cohorts' users alone.
        units = materialize(units, "units")
        revenue = materialize(
            daily_user_revenue(purchases)
            .join(units.select("user_id").distinct(), "user_id", "left_semi")
            .select("user_id", "purchase_date", "net"),
            "revenue",
        )
        # A day before the window matters only for what was bought on it. A table of its own shows how few those are.
        bought = materialize(
            revenue.filter(F.col("purchase_date") < F.lit(config.window_start)).select("user_id", F.col("purchase_date").alias("activity_date")),
            "early_purchases",
        )
        early = activity.filter(~inside).join(bought, ["user_id", "activity_date"], "left_semi")
        blocks = blocks.unionByName(day_blocks(early))
        units = units.join(revenue_by_day(revenue, "net"), "user_id", "left")
    # Without revenue only ages from 0 on count, and no cohort is older than the window.
    out = (
        with_days(units.join(blocks, "user_id"))
        .withColumn("age", F.datediff("activity_date", "join_date"))
        .filter(F.col("age") <= config.max_age)
    )
    if purchases is None:
        return out.withColumn("net", F.lit(None).cast("decimal(28,2)"))
    return out.withColumn("net", F.col("bought")[F.col("activity_date")]["net"]).drop("bought")
