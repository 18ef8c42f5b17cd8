"""One run of the cohort and lifetime-value model over all segments at once.

``CohortPlan`` builds each shared frame once (profiles, cohort cells, daily
active users, uplift, ARPI, curve points, fits) and hands the same lazy
DataFrame to every job that needs it, so one Spark action computes each
exchange once.  The cohort cells, the uplift and the fits are small and read by
many branches; they are written as tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.functions.curves import equation_text
from cohortlift.operators import cohorts, curves, facts, profiles, uplift
from cohortlift.plans.storage import materialize
from cohortlift.sources.readers import Sources

# Segment columns that come from the activity row, usable for daily active users.
ACTIVITY_SEGMENT_COLUMNS = ("country_name", "platform", "country_code")


class CohortPlan:
    """Lazily built frames of one run.

    ``keys`` are the grouping columns of the curves (the configured segment by
    default).  Organic figures, daily active users, retained users, uplift
    and share are computed at the activity-derived part of the keys
    (``base_keys``); with channel among the keys every channel's cohort
    shares its segment's organic figures.
    """

    #: Whether the cells leave out ages that a cohort has not reached; curves don't need those.
    reached_only = False

    def __init__(self, sources: Sources, config: LtvConfig, keys: list[str] | None = None):
        self.sources = sources
        self.config = config
        self.keys = list(keys if keys is not None else config.segment)
        self.base_keys = [k for k in self.keys if k in ACTIVITY_SEGMENT_COLUMNS]
        self._cells: dict[tuple[str, ...], DataFrame] = {}

    # -- user level ---------------------------------------------------------

    @cached_property
    def profiles(self) -> DataFrame:
        s = self.sources
        s.require("activity", "countries", "installs")
        return profiles.user_profiles(s.activity, s.countries, s.installs, self.config)

    @cached_property
    def max_date(self) -> DataFrame:
        return facts.max_activity_date(self.sources.activity)

    # -- cohort level -------------------------------------------------------

    def _unit_totals(self, keys: list[str], base_keys: list[str]) -> DataFrame:
        """Unit-days summed per cohort and age at ``keys``, and where ``pooled`` at ``base_keys``."""
        s = self.sources
        units = facts.profile_units(self.profiles, keys, s.guild_joins)
        if keys == base_keys:
            units = units.withColumn("pooled", F.lit(False))
        else:
            units = facts.with_pooled_units(materialize(units, "units"), base_keys)
        return cohorts.cohort_age_totals(facts.unit_days(units, s.activity, s.purchases, self.config), [*keys, "pooled"])

    @cached_property
    def totals(self) -> DataFrame:
        return materialize(self._unit_totals(self.keys, self.base_keys), "cohort_totals")

    def cells(self, keys: list[str] | None = None, written: bool = True) -> DataFrame:
        """Cohort cells at ``keys``, which are those of the plan or its ``base_keys``.

        written: as a table, for several readers. One that reads them once does without, and columns that it leaves out aren't computed.
        """
        keys = list(self.keys if keys is None else keys)
        tag = tuple(keys)
        if tag not in self._cells:
            totals = self.totals.filter(F.col("pooled") == F.lit(keys != self.keys))
            totals = totals.drop("pooled", *[k for k in self.keys if k not in keys])
            cells = cohorts.cohort_cells(totals, keys, self.max_date, self.config, self.reached_only)
            if not written:
                return cells
            self._cells[tag] = materialize(cells, "cells")
        return self._cells[tag]

    @cached_property
    def base_cells(self) -> DataFrame:
        return self.cells(self.base_keys)

    @cached_property
    def dau(self) -> DataFrame:
        s = self.sources
        return cohorts.daily_active_users(s.activity, s.countries, self.config, self.base_keys)

    @cached_property
    def uplift(self) -> DataFrame:
        found = uplift.cohort_uplift(
            self.base_cells, self.dau, self.base_keys, self.config.alignment, self.config.paid_only
        )
        # ARPI and the fits of cohorts each read it, and all activity is counted for it.
        return materialize(found, "uplift")

    def _revenue_cells(self, cells: DataFrame) -> DataFrame:
        """Cells whose matured empty revenue is 0 when ``zero_fill`` is set, else unchanged."""
        if not self.config.zero_fill:
            return cells
        return cohorts.fill_matured_revenue(cells)

    @cached_property
    def arpi(self) -> DataFrame:
        return uplift.cohort_arpi(
            self._revenue_cells(self.cells()),
            self.keys,
            self._revenue_cells(self.base_cells),
            self.base_keys,
            self.uplift,
            self.config.epsilon,
            self.config.paid_only,
        )

    @cached_property
    def arpi_cells(self) -> DataFrame:
        return self.arpi

    # -- curves -------------------------------------------------------------

    @cached_property
    def mean_curve(self) -> DataFrame:
        return curves.mean_arpi_curve(self.arpi_cells, self.keys, self.config.horizon)

    @cached_property
    def points(self) -> DataFrame:
        if self.config.x_mode == "age":
            return curves.age_indexed_curve(self.mean_curve, self.keys)
        return curves.ranked_curve(self.mean_curve, self.keys)

    @cached_property
    def fits(self) -> DataFrame:
        return materialize(curves.fit_segment_curves(self.points, self.keys, self.config.fit_bounds), "fits")

    @cached_property
    def cohort_fits(self) -> DataFrame:
        """Tiered fit of every cohort's own curve."""
        points = curves.distinct_ranked_cohort_curve(self.arpi, self.keys)
        listed = self.uplift.select(*self.keys, "join_date")
        return materialize(curves.fit_cohort_curves(points, listed, self.keys), "cohort_fits")

    def ltv_profiles(
        self, run_ts: dt.datetime | None = None, channel: str | None = "No Channel", fits: DataFrame | None = None
    ) -> DataFrame:
        """Published form of ``fits``, by default all of the plan: one row per segment with the equation text."""
        ts = run_ts or self.config.run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        channel_col = F.lit(channel) if channel is not None else F.col("channel")
        country = F.col("country_name") if "country_name" in self.keys else F.lit(None).cast("string")
        platform = F.col("platform") if "platform" in self.keys else F.lit(None).cast("string")
        return (self.fits if fits is None else fits).select(
            F.lit(ts).cast("timestamp").alias("run_ts"),
            country.alias("country"),
            platform.alias("platform"),
            channel_col.cast("string").alias("channel"),
            equation_text(F.col("a"), F.col("b"), F.col("c")).alias("equation"),
            "a",
            "b",
            "c",
        )
