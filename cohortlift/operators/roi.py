"""Return on ad spend per channel cohort: adjusted cost per install, ROI,
payback day and current yield, on the forecast ARPI curve.

The channel report works at (channel, cohort date) pooled over countries and
platforms, because spend is reported per network and day only.  Installs,
retention and paid revenue are the channel's own; the organic install rate,
organic installs and organic revenue are shared by every channel of the day,
and each channel is credited uplift for its own returning users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.numeric import round_half_even, safe_divide
from cohortlift.operators.cohorts import retained_by_day
from cohortlift.operators.spend import spend_date_spine


def channel_cohorts(
    channel_cells: DataFrame,
    day_cells: DataFrame,
    dau: DataFrame,
    spend: DataFrame,
    alignment: str,
) -> DataFrame:
    """Per channel and cohort date: installs, uplift, share, spend and aCPI.

    ``channel_cells`` are cohort cells keyed by channel, ``day_cells`` the
    same pooled over channels (keys ``[]``), ``dau`` daily active users by
    ``activity_date`` and ``spend`` the spend per ``spend_date`` and
    ``ad_network``.  Every channel with spend has a row on every cohort date,
    so money spent on a day without installs stays in the table.
    """
    org = day_cells.filter(F.col("age") == 0).select("join_date", "maturity", F.col("org_active").alias("org_installs"))
    rate = org.join(dau.select(F.col("activity_date").alias("join_date"), "dau"), "join_date", "left").select(
        "join_date", "maturity", "org_installs", "dau", safe_divide(F.col("org_installs"), F.col("dau")).alias("rate")
    )
    installs = channel_cells.filter(F.col("age") == 0).select("channel", "join_date", F.col("active").alias("installs"))
    spent = spend_date_spine(spend, org.select("join_date")).withColumnRenamed("ad_network", "channel")
    retained = retained_by_day(channel_cells, ["channel"], alignment, dates=spent.select("channel", "join_date"))
    table = (
        spent.join(installs, ["channel", "join_date"], "left")
        .join(retained, ["channel", "join_date"], "left")
        .join(rate, "join_date", "left")
        .withColumn("installs", F.coalesce("installs", F.lit(0)).cast("bigint"))
        .withColumn("uplift", round_half_even(F.col("rate") * F.col("retained")))
    )
    effective = F.col("installs") + F.col("uplift")
    return table.select(
        "channel",
        "join_date",
        "maturity",
        "installs",
        "org_installs",
        "dau",
        "retained",
        "rate",
        "uplift",
        safe_divide(F.col("uplift"), F.col("org_installs")).alias("share"),
        effective.alias("effective"),
        "spend",
        F.when(F.col("spend") > 0, safe_divide(F.col("spend"), effective)).alias("acpi"),
    )


def channel_arpi(channel_cells: DataFrame, day_cells: DataFrame, cohorts: DataFrame, epsilon: float) -> DataFrame:
    """ARPI per channel cohort and age: (org_rev x share + paid_rev) / (installs + uplift + epsilon)."""
    org = day_cells.select("join_date", "age", "org_rev")
    paid = channel_cells.select("channel", "join_date", "age", "paid_rev")
    joined = paid.join(cohorts.select("channel", "join_date", "share", "installs", "uplift"), ["channel", "join_date"]).join(
        org, ["join_date", "age"]
    )
    blended = F.col("org_rev").cast("double") * F.col("share") + F.col("paid_rev").cast("double")
    return joined.select(
        "channel", "join_date", "age", (blended / (F.col("installs") + F.col("uplift") + F.lit(epsilon))).alias("arpi")
    )


def roi_at_horizons(forecast: DataFrame, cohorts: DataFrame, keys: list[str], ages: tuple[int, ...]) -> DataFrame:
    """Forecast ARPI over aCPI at each age in ``ages``; 1 is break-even, NULL without spend."""
    group = [*keys, "join_date"]
    wide = forecast.groupBy(*group).agg(
        *[F.max(F.when(F.col("age") == a, F.col("arpi"))).alias(f"arpi_d{a}") for a in ages]
    )
    joined = wide.join(cohorts.select(*group, "acpi"), group)
    return joined.select(*group, "acpi", *[safe_divide(F.col(f"arpi_d{a}"), F.col("acpi")).alias(f"d{a}_roi") for a in ages])


def payback_day(forecast: DataFrame, cohorts: DataFrame, keys: list[str]) -> DataFrame:
    """First age at which forecast ARPI reaches aCPI; NULL if never within the forecast or without spend."""
    group = [*keys, "join_date"]
    joined = forecast.join(cohorts.select(*group, "acpi"), group)
    return joined.groupBy(*group).agg(
        F.first("acpi").alias("acpi"),
        F.min(F.when(F.col("acpi").isNotNull() & (F.col("arpi") >= F.col("acpi")), F.col("age"))).alias("payback_day"),
    )


def current_yield(forecast: DataFrame, cohorts: DataFrame, keys: list[str]) -> DataFrame:
    """ARPI at the cohort's present age (its maturity) over aCPI."""
    group = [*keys, "join_date"]
    joined = forecast.join(cohorts.select(*group, "acpi", "maturity"), group).filter(F.col("age") == F.col("maturity"))
    return joined.select(*group, "maturity", "arpi", safe_divide(F.col("arpi"), F.col("acpi")).alias("current_yield"))


def scale_arpi(forecast: DataFrame, factor: float) -> DataFrame:
    """ARPI net of a store fee: every value times ``factor``."""
    return forecast.withColumn("arpi", F.col("arpi") * F.lit(factor))
