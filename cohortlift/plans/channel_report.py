"""The channel report: per acquisition channel and cohort date, adjusted cost
per install, installs, payback day, current yield and ROI at days 7, 30 and 90.

Every channel cohort gets its own tiered curve fit, the forecast fills the
ages the cohort has not reached, and ROI, payback and yield are read off
the forecast against the cohort's adjusted cost per install.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.functions.numeric import dollars, percent
from cohortlift.operators import cohorts, curves, facts, roi, spend
from cohortlift.plans.storage import materialize
from cohortlift.sources.readers import Sources

KEYS = ["channel"]


class ChannelReportPlan:
    """Lazily built frames of the channel report."""

    def __init__(self, sources: Sources, config: LtvConfig, profiles: DataFrame):
        self.sources = sources
        self.config = config
        self._profiles = profiles

    @cached_property
    def all_profiles(self) -> DataFrame:
        """What the report needs of the profiles; channels and the pooled figures both read it."""
        return materialize(self._profiles.select("user_id", "join_date", "channel"), "profiles")

    @cached_property
    def spend(self) -> DataFrame:
        return spend.daily_channel_spend(self.sources.ad_spend, self.config)

    @cached_property
    def profiles(self) -> DataFrame:
        """Profile rows of channels that have spend, channel names aliased like the spend feed."""
        return spend.channels_with_spend(self.all_profiles, self.spend, self.config)

    @cached_property
    def max_date(self) -> DataFrame:
        return facts.max_activity_date(self.sources.activity)

    @cached_property
    def totals(self) -> DataFrame:
        """Unit-days summed per cohort and age: by channel, and where ``pooled`` for all profiled users."""
        s = self.sources
        by_channel = facts.profile_units(self.profiles, KEYS, s.guild_joins).withColumn("pooled", F.lit(False))
        everyone = facts.profile_units(self.all_profiles, [], s.guild_joins).withColumn("pooled", F.lit(True))
        units = by_channel.unionByName(everyone, allowMissingColumns=True)
        days = facts.unit_days(units, s.activity, s.purchases, self.config)
        return materialize(cohorts.cohort_age_totals(days, [*KEYS, "pooled"]), "cohort_totals")

    @cached_property
    def channel_cells(self) -> DataFrame:
        totals = self.totals.filter(~F.col("pooled")).drop("pooled")
        return materialize(cohorts.cohort_cells(totals, KEYS, self.max_date, self.config), "cells")

    @cached_property
    def day_cells(self) -> DataFrame:
        """Cells of all profiled users pooled by cohort date: the shared organic figures."""
        totals = self.totals.filter("pooled").drop("pooled", *KEYS)
        return materialize(cohorts.cohort_cells(totals, [], self.max_date, self.config), "cells")

    @cached_property
    def dau(self) -> DataFrame:
        return cohorts.global_daily_active_users(self.sources.activity, self.config)

    @cached_property
    def cohorts(self) -> DataFrame:
        table = roi.channel_cohorts(self.channel_cells, self.day_cells, self.dau, self.spend, self.config.alignment)
        return materialize(table, "channel_cohorts")

    @cached_property
    def arpi(self) -> DataFrame:
        return roi.channel_arpi(self.channel_cells, self.day_cells, self.cohorts, self.config.epsilon)

    @cached_property
    def fits(self) -> DataFrame:
        points = curves.distinct_ranked_cohort_curve(self.arpi, KEYS)
        listed = self.cohorts.select(*KEYS, "join_date")
        return materialize(curves.fit_cohort_curves(points, listed, KEYS), "cohort_fits")

    @cached_property
    def forecast(self) -> DataFrame:
        return curves.forecast_arpi(self.arpi, self.fits, KEYS, self.config.forecast_horizon, self.config.forecast_age_shift)

    def metrics(self, forecast: DataFrame | None = None) -> DataFrame:
        """aCPI, installs, payback, yield and ROI per channel cohort on ``forecast``."""
        fc = self.forecast if forecast is None else forecast
        group = [*KEYS, "join_date"]
        r = roi.roi_at_horizons(fc, self.cohorts, KEYS, self.config.roi_ages)
        p = roi.payback_day(fc, self.cohorts, KEYS).select(*group, "payback_day")
        y = roi.current_yield(fc, self.cohorts, KEYS).select(*group, "current_yield")
        base = self.cohorts.select(*group, "acpi", "installs", "uplift", "spend")
        out = base.join(r.drop("acpi"), group, "left").join(p, group, "left").join(y, group, "left")
        return out.select(
            F.col("join_date").alias("date"),
            F.col("channel").alias("channel_name"),
            "acpi",
            "installs",
            "uplift",
            "spend",
            F.col("payback_day").alias("days_to_backout"),
            "current_yield",
            *[f"d{a}_roi" for a in self.config.roi_ages],
        )

    def formatted(self, report: DataFrame | None = None) -> DataFrame:
        """The report for reading: money as dollar text, ROI and yield as percentages."""
        r = self.metrics() if report is None else report
        ratios = ["current_yield", *[f"d{a}_roi" for a in self.config.roi_ages]]
        return r.select(
            "date",
            "channel_name",
            dollars(F.col("acpi")).alias("acpi"),
            "installs",
            dollars(F.col("spend")).alias("spend"),
            "days_to_backout",
            *[percent(F.col(c)).alias(c) for c in ratios],
        )

    def net_of_fee(self) -> DataFrame:
        return self.metrics(roi.scale_arpi(self.forecast, self.config.fee_factor))
