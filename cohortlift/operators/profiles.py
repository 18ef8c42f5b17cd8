"""User profiles: install date, install-day country and platform, first touch.

A user's cohort is the earliest join date the client ever reported.  Its
country and platform come from an activity row logged on that same day
(activity_date = join_date); a user without such a row is in no cohort.
Attribution is the earliest valid install touch of the game; users without
one are organic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.functions.channels import normalize_channel
from cohortlift.operators.lookups import country_name_by_code

TOUCH_COLUMNS = ("campaign_name_id", "campaign_group_id", "campaign_name", "source_app", "creative")
PROFILE_COLUMNS = (
    "user_id",
    "join_date",
    "country_code",
    "country_name",
    "platform",
    "channel",
    "campaign_name_id",
    "campaign_group_id",
    "campaign_name",
    "publisher",
    "creative",
)


def first_join_date(activity: DataFrame) -> DataFrame:
    """Earliest join date per user over all history, and how many join dates the user has."""
    return activity.groupBy("user_id").agg(
        F.min("join_date").alias("join_date"),
        F.count_distinct("join_date").alias("n_join_dates"),
    )


def install_day_profile(activity: DataFrame, countries: DataFrame, config: LtvConfig) -> DataFrame:
    """Install-day country and platform of each user who joined in the window.

    Among the user's rows logged on the earliest join date, the smallest
    (country_code, platform, country_name) wins, NULLs last.  The earliest
    join date is taken over all history before the window filter, so a
    returning user is never mistaken for a new one.
    """
    # One scan: a row per (user, code, platform), then the user's earliest install-day row.
    places = activity.groupBy("user_id", "country_code", "platform").agg(
        F.min("join_date").alias("first_join"),
        F.min(F.when(F.col("activity_date") == F.col("join_date"), F.col("join_date"))).alias("install_day"),
    )
    place = F.struct(
        "install_day",
        F.col("country_code").isNull().alias("code_missing"),
        F.col("country_code"),
        F.col("platform").isNull().alias("platform_missing"),
        F.col("platform"),
    )
    chosen = (
        places.groupBy("user_id")
        .agg(F.min("first_join").alias("join_date"), F.min(F.when(F.col("install_day").isNotNull(), place)).alias("pick"))
        .filter((F.col("pick.install_day") == F.col("join_date")) & (F.col("join_date") >= F.lit(config.window_start)))
        .select("user_id", "join_date", "pick.country_code", "pick.platform")
    )
    names = country_name_by_code(countries)
    return chosen.join(names, chosen["country_code"] == names["lookup_code"], "left").select(
        "user_id", "join_date", chosen["country_code"], "platform", "country_name"
    )


def install_day_history(activity: DataFrame, countries: DataFrame, config: LtvConfig, last: dt.date) -> DataFrame:
    """``install_day_profile`` as it stood on each day up to ``last``, knowing only the activity up to that day.

    A profile holds from its join date until the day before ``until``, on which
    the first row with an earlier join date came (NULL if none did).
    """
    seen = activity.filter((F.col("activity_date") <= F.lit(last)) & F.col("join_date").isNotNull())
    places = seen.groupBy("user_id", "join_date", "country_code", "platform").agg(
        F.min("activity_date").alias("seen"), F.bool_or(F.col("activity_date") == F.col("join_date")).alias("on_install_day")
    )
    place = F.struct(
        F.col("country_code").isNull().alias("code_missing"), "country_code", F.col("platform").isNull().alias("platform_missing"), "platform"
    )
    earlier = Window.partitionBy("user_id").orderBy("join_date").rowsBetween(Window.unboundedPreceding, -1)
    chosen = (
        places.groupBy("user_id", "join_date")
        .agg(F.min("seen").alias("seen"), F.min(F.when(F.col("on_install_day"), place)).alias("pick"))
        .withColumn("until", F.min("seen").over(earlier))
        .filter(F.col("pick").isNotNull() & (F.col("join_date") >= F.lit(config.window_start)))
        .filter(F.col("until").isNull() | (F.col("until") > F.greatest(F.col("join_date"), F.lit(config.as_of))))
        .select("user_id", "join_date", "until", "pick.country_code", "pick.platform")
    )
    names = country_name_by_code(countries)
    return chosen.join(names, chosen["country_code"] == names["lookup_code"], "left").drop("lookup_code")


def valid_installs(installs: DataFrame, config: LtvConfig) -> DataFrame:
    """Attribution rows that count as installs of the game.

    The app id must match, the attribution type must be exactly ``Install``
    and the user id must be longer than two characters (placeholder ids such
    as ``0``, ``-1`` or ``na`` are out).
    """
    return installs.filter(
        (F.col("app_id") == F.lit(config.app_id))
        & (F.col("attribution") == F.lit("Install"))
        & (F.length("user_id") > 2)
    )


def earliest_touches(installs: DataFrame, config: LtvConfig) -> DataFrame:
    """Valid install rows at each user's earliest install time, kept together by user for what follows."""
    valid = valid_installs(installs, config).filter(F.col("install_ts").isNotNull())
    earliest = valid.groupBy("user_id").agg(F.min("install_ts").alias("earliest"))
    # No time is before the earliest. An equality would deal the rows by user and time, and they'd have to be sent again.
    return valid.join(earliest, "user_id").filter(F.col("install_ts") <= F.col("earliest")).drop("earliest")


def first_touch_attribution(installs: DataFrame, config: LtvConfig) -> DataFrame:
    """Valid install touches at each user's earliest install time.

    Touches tied on the earliest time all stay, one row per distinct
    (lower-cased source, campaign columns, os).
    """
    distinct_touches = earliest_touches(installs, config).select(
        "user_id",
        "install_ts",
        F.lower("campaign_source").alias("source"),
        *TOUCH_COLUMNS,
        "os",
    ).distinct()
    return distinct_touches.select(
        "user_id",
        "install_ts",
        normalize_channel(F.col("source"), config.channel_rules).alias("channel"),
        *TOUCH_COLUMNS,
        "os",
    )


def first_touch_one_per_user(installs: DataFrame, config: LtvConfig) -> DataFrame:
    """First touch with ties broken: the smallest tied row wins (NULLs first).

    ``n_tied`` counts the user's tied first-touch rows.
    """
    touches = first_touch_attribution(installs, config)
    pick = F.min(
        F.struct("channel", "campaign_name", "campaign_name_id", "campaign_group_id", "source_app", "creative", "os")
    )
    return touches.groupBy("user_id", "install_ts").agg(
        pick.alias("pick"), F.count(F.lit(1)).alias("n_tied")
    ).select("user_id", "install_ts", "pick.channel", "pick.campaign_name", "n_tied")


def profile_touches(installs: DataFrame, config: LtvConfig) -> DataFrame:
    """Distinct first-touch rows in profile form (publisher = source app)."""
    touches = earliest_touches(installs, config).select(
        "user_id",
        normalize_channel(F.lower("campaign_source"), config.channel_rules).alias("channel"),
        "campaign_name_id",
        "campaign_group_id",
        "campaign_name",
        F.col("source_app").alias("publisher"),
        "creative",
    ).distinct()
    if config.ties == "first":
        pick = F.min(F.struct("channel", "campaign_name_id", "campaign_group_id", "campaign_name", "publisher", "creative"))
        touches = touches.groupBy("user_id").agg(pick.alias("t")).select("user_id", "t.*")
    return touches


def user_profiles(activity: DataFrame, countries: DataFrame, installs: DataFrame, config: LtvConfig) -> DataFrame:
    """First-touch profile of every user who joined in the window.

    One row per user and distinct first touch (ties stay unless
    ``config.ties == 'first'``); users without a touch, or whose touch has no
    source, are ``organic``.  Users with a NULL country name or platform
    belong to no segment and are dropped after the install-day choice.
    """
    return with_first_touch(install_day_profile(activity, countries, config), installs, config)


def with_first_touch(base: DataFrame, installs: DataFrame, config: LtvConfig) -> DataFrame:
    """User profiles from install-day profiles, whose further columns are kept."""
    further = [c for c in base.columns if c not in PROFILE_COLUMNS]
    for c in ("country_name", "platform"):
        base = base.filter(F.col(c).isNotNull())
    if config.markets is not None:
        base = base.filter(F.col("country_name").isin(list(config.markets)))
    if config.platforms is not None:
        base = base.filter(F.col("platform").isin(list(config.platforms)))
    touches = profile_touches(installs, config)
    joined = base.join(touches, "user_id", "left")
    return joined.select(
        "user_id",
        "join_date",
        "country_code",
        "country_name",
        "platform",
        F.coalesce(F.col("channel"), F.lit("organic")).alias("channel"),
        "campaign_name_id",
        "campaign_group_id",
        "campaign_name",
        "publisher",
        "creative",
        *further,
    )
