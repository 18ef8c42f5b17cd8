"""Recompute the lifetime-value profiles for each day of a range, as if run on that day.

Each day d sees activity up to d and purchases up to UTC day d (attribution,
guild joins and the country lookup whole), uses d as the as-of day and is
stamped with d at midnight UTC.  The inputs are read once for all days, whose
cohorts are told apart by the as-of day from then on.  Each day is appended
to the profiles table in its own write, then noted in a table of finished days
beside it (a day may have no fit and so no rows).  A restarted backfill skips
the days found in either.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.operators import cohorts, profiles
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.plans.storage import materialize
from cohortlift.sources import sinks
from cohortlift.sources.readers import Sources, utc_date


def as_of_view(sources: Sources, day: dt.date) -> Sources:
    """The inputs as they stood at the end of ``day``."""
    return Sources(
        activity=sources.activity.filter(F.col("activity_date") <= F.lit(day)),
        countries=sources.countries,
        installs=sources.installs,
        purchases=sources.purchases.filter(utc_date(F.col("purchase_ts")) <= F.lit(day)),
        guild_joins=sources.guild_joins,
        ad_spend=sources.ad_spend,
    )


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)


def days_table(target: str) -> str:
    """Where the finished days of the profiles table ``target`` are noted."""
    return f"{target.rstrip('/')}-finished-days"


def finished_days(spark: SparkSession, table: str) -> set[dt.date]:
    """UTC days of ``run_ts`` in a table (an absent table has none)."""
    try:
        done = spark.read.parquet(table).select(utc_date(F.col("run_ts")).alias("d")).distinct().collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r["d"] for r in done}


class BackfillPlan(CohortPlan):
    """A ``CohortPlan`` whose figures come once for each of ``days``, with ``as_of`` among the keys.

    A user's active days are counted once. They belong to every day that knew
    the user's profile and had seen that much of the cohort's activity.
    """

    reached_only = True

    def __init__(self, sources: Sources, config: LtvConfig, days: list[dt.date]):
        super().__init__(sources, config.with_(as_of=min(days)))
        self.days = days
        self.segment, self.base_segment = self.keys, self.base_keys
        self.keys, self.base_keys = ["as_of", *self.segment], ["as_of", *self.base_segment]

    def _on_days(self, rows: DataFrame, date: str) -> DataFrame:
        """A row for each as-of day whose cohort window had begun by ``date``."""
        windows = [F.struct(F.lit(d).alias("as_of"), F.lit(self.config.with_(as_of=d).window_start).alias("start")) for d in self.days]
        return rows.select("*", F.inline(F.array(*windows))).filter(F.col(date) >= F.col("start")).drop("start")

    @cached_property
    def profiles(self) -> DataFrame:
        s = self.sources
        known = profiles.install_day_history(s.activity, s.countries, self.config, max(self.days))
        return profiles.with_first_touch(known, s.installs, self.config)

    @cached_property
    def max_date(self) -> Column:
        """Latest activity date that each as-of day knew."""
        date = F.col("activity_date")
        known = self.sources.activity.filter(date <= F.lit(max(self.days))).groupBy(F.greatest(date, F.lit(min(self.days)))).agg(F.max(date))
        dates = [r[1] for r in known.collect()]
        latest = [F.lit(max((x for x in dates if x <= d), default=None)).cast("date") for d in self.days]
        return F.create_map(*[c for pair in zip(map(F.lit, self.days), latest, strict=True) for c in pair])[F.col("as_of")]

    @cached_property
    def totals(self) -> DataFrame:
        counted = materialize(self._unit_totals([*self.segment, "until"], [*self.base_segment, "until"]), "user_totals")
        measures = [c for c in counted.columns if c not in (*self.segment, "until", "pooled", "join_date", "age")]
        known = self._on_days(counted, "join_date").filter(
            (F.date_add("join_date", F.col("age")) <= F.col("as_of")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))
        )
        totals = known.groupBy(*self.keys, "pooled", "join_date", "age").agg(*[F.sum(m).alias(m) for m in measures])
        return materialize(totals, "cohort_totals")

    @cached_property
    def dau(self) -> DataFrame:
        s = self.sources
        users = materialize(cohorts.daily_active_users(s.activity, s.countries, self.config, self.base_segment), "daily_active_users")
        return self._on_days(users, "activity_date").filter(F.col("activity_date") <= F.col("as_of"))


def backfill_profiles(
    spark: SparkSession,
    sources: Sources,
    config: LtvConfig,
    first: dt.date,
    last: dt.date,
    target: str,
) -> DataFrame:
    """Append the profiles of every day in [first, last] not yet in ``target``; return the table."""
    done = finished_days(spark, target) | finished_days(spark, days_table(target))
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    days = [day for day in days if day not in done]
    if days:
        plan = BackfillPlan(sources, config, days)
        for day in days:
            sinks.append_profiles(plan.ltv_profiles(midnight(day), fits=plan.fits.filter(F.col("as_of") == F.lit(day))), target)
            spark.range(1).select(F.lit(midnight(day)).cast("timestamp").alias("run_ts")).write.mode("append").parquet(days_table(target))
    return sinks.read_back(spark, target).filter(
        (F.col("run_ts") >= F.lit(midnight(first)).cast("timestamp"))
        & (F.col("run_ts") <= F.lit(midnight(last)).cast("timestamp"))
    )
