"""The cohort model repeated on redrawn players, to see how far its curves can be trusted."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.operators import cohorts, curves, facts
from cohortlift.operators.resampling import MEASURES, player_group, redrawn_mean_curves
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.plans.storage import materialize
from cohortlift.sources.readers import Sources


class RedrawnPlan(CohortPlan):
    """A ``CohortPlan`` whose curves come once for each redraw, with ``redraw`` among the keys.

    Players are counted once for all redraws. Redraw 0 is the data as it is.
    The latest day of activity is that of the data in all of them.
    """

    def __init__(self, sources: Sources, config: LtvConfig, redraws: int, seed: int):
        super().__init__(sources, config)
        self.segment, self.keys = self.keys, [*self.keys, "redraw"]
        self.redraws, self.seed = redraws, seed

    @cached_property
    def mean_curve(self) -> DataFrame:
        s, group = self.sources, player_group(F.col("user_id"))
        units = facts.profile_units(self.profiles, self.segment, s.guild_joins)
        days = facts.unit_days(units, s.activity, s.purchases, self.config).withColumn("player_group", group)
        cents = lambda c: F.coalesce(F.col(c) * 100, F.lit(0)).cast("bigint")
        totals = (
            cohorts.cohort_age_totals(days, [*self.segment, "player_group"])
            .withColumns({"org_cents": cents("org_net"), "paid_cents": cents("paid_net"), "day": F.unix_date("join_date")})
        )
        users = cohorts.segment_activity(s.activity, s.countries, self.config, self.segment).select(*self.segment, "activity_date", "user_id")
        dau = users.distinct().groupBy(*self.segment, F.unix_date("activity_date").alias("day"), group.alias("player_group")).agg(F.count("*").alias("active"))
        dau = dau.withColumns({"age": F.lit(-1)} | {m: F.lit(0).cast("bigint") for m in MEASURES[1:]})
        columns = [*self.segment, "day", F.col("age").cast("int").alias("age"), "player_group", *MEASURES]
        # Players of a segment can be active on days that have no cohort, but a segment without cohorts has no curve.
        sums = totals.select(*columns).unionByName(dau.select(*columns))
        last_day = self.max_date.first()[0]
        return materialize(redrawn_mean_curves(sums, self.segment, last_day, self.config, self.redraws, self.seed), "redrawn_curves")

    def intervals(self, ages: list[int], level: float) -> DataFrame:
        """Per segment and age: the predicted value, and the range that holds ``level`` of the redrawn ones."""
        values = curves.curve_forecast(self.fits, self.keys, min(ages), max(ages)).filter(F.col("age").isin(ages))
        redrawn = F.when(F.col("redraw") > 0, F.col("predicted"))
        edge = lambda share: F.percentile(redrawn, F.lit(share))
        found = values.groupBy(*self.segment, "age").agg(
            F.max(F.when(F.col("redraw") == 0, F.col("predicted"))).alias("predicted"),
            edge((1 - level) / 2).alias("low"),
            edge((1 + level) / 2).alias("high"),
        )
        # A segment may get a curve in some redraws only; it has none then.
        return found.filter("predicted is not null")
