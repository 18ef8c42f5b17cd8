"""Organic uplift: organic installs credited to paid acquisition, and ARPI.

Per cohort date, the organic rate is organic installs over daily active
users.  Users brought by earlier acquisition who return on that day are
assumed to bring organic installs at the same rate, so rate x retained users
(rounded half to even) is the uplift credited to paid.  Its share of the
day's organic installs scales the cohort's organic revenue curve, which is
added to paid revenue and divided by installs plus uplift: the cohort's
cumulative revenue per effective install (ARPI).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.functions.numeric import round_half_even, safe_divide
from cohortlift.operators.cohorts import retained_by_day


def cohort_uplift(
    cells: DataFrame,
    dau: DataFrame,
    keys: list[str],
    alignment: str = "reference",
    paid_only: bool = False,
) -> DataFrame:
    """Per segment and cohort, newest cohort of each segment dropped.

    installs      active at age 0 (paid users only with ``paid_only``)
    org_installs  organic users active at age 0
    dau           distinct active users of the segment on the cohort date
    retained      returning users booked on the cohort date
    rate          org_installs / dau (NULL when dau is 0 or missing)
    uplift        round_half_even(rate * retained)
    share         uplift / org_installs, not capped at 1 (NULL for 0 organic installs)
    effective     installs + uplift
    """
    age0 = cells.filter((F.col("age") == 0) & ~F.col("newest_cohort")).select(
        *keys,
        "join_date",
        F.col("paid_active" if paid_only else "active").alias("installs"),
        F.col("org_active").alias("org_installs"),
    )
    retained = retained_by_day(cells, keys, alignment, "paid_active" if paid_only else "active")
    day_users = dau.select(*keys, F.col("activity_date").alias("join_date"), "dau")
    table = age0.join(retained, [*keys, "join_date"], "left").join(day_users, [*keys, "join_date"], "left")
    rate = safe_divide(F.col("org_installs"), F.col("dau"))
    table = table.withColumn("rate", rate)
    table = table.withColumn("uplift", round_half_even(F.col("rate") * F.col("retained")))
    return table.select(
        *keys,
        "join_date",
        "installs",
        "org_installs",
        "dau",
        "retained",
        "rate",
        "uplift",
        safe_divide(F.col("uplift"), F.col("org_installs")).alias("share"),
        (F.col("installs") + F.col("uplift")).alias("effective"),
    )


def attributed_organic_revenue(org_cells: DataFrame, uplift: DataFrame, keys: list[str]) -> DataFrame:
    """Organic revenue curve of each cohort scaled by its uplift share (double)."""
    joined = org_cells.select(*keys, "join_date", "age", "org_rev").join(
        uplift.select(*keys, "join_date", "share"), [*keys, "join_date"]
    )
    return joined.select(
        *keys, "join_date", "age", (F.col("org_rev").cast("double") * F.col("share")).alias("attributed")
    )


def cohort_arpi(
    paid_cells: DataFrame,
    keys: list[str],
    org_cells: DataFrame,
    base_keys: list[str],
    uplift: DataFrame,
    epsilon: float,
    paid_only: bool = False,
) -> DataFrame:
    """Cumulative revenue per effective install for each cohort and age.

    arpi = (org_rev x share + paid_rev) / (installs + uplift + epsilon).
    ``paid_cells`` give installs and paid revenue at ``keys``; organic
    revenue, share and uplift come at ``base_keys`` (equal to ``keys`` for
    segment curves, coarser when channel is a key).  NULL when either
    revenue or the share is NULL.
    """
    org = org_cells.select(*base_keys, "join_date", "age", "org_rev")
    up = uplift.select(*base_keys, "join_date", "share", "uplift")
    installs = paid_cells.filter(F.col("age") == 0).select(
        *keys, "join_date", F.col("paid_active" if paid_only else "active").alias("installs")
    )
    paid = paid_cells.select(*keys, "join_date", "age", "paid_rev")
    joined = (
        paid.join(installs, [*keys, "join_date"])
        .join(up, [*base_keys, "join_date"])
        .join(org, [*base_keys, "join_date", "age"])
    )
    blended = F.col("org_rev").cast("double") * F.col("share") + F.col("paid_rev").cast("double")
    return joined.select(
        *keys,
        "join_date",
        "age",
        "org_rev",
        "paid_rev",
        "share",
        "uplift",
        "installs",
        (F.col("org_rev").cast("double") * F.col("share")).alias("attributed"),
        blended.alias("blended"),
        (blended / (F.col("installs") + F.col("uplift") + F.lit(epsilon))).alias("arpi"),
    )


def mask_immature(arpi: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """ARPI with gaps set to 0 where the cohort has reached the age and NULL where it has not."""
    mat = cells.filter(F.col("age") == 0).select(*keys, "join_date", "maturity")
    joined = arpi.join(mat, [*keys, "join_date"])
    return joined.select(
        *keys,
        "join_date",
        "age",
        F.when(F.col("age") > F.col("maturity"), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("arpi"), F.lit(0.0)))
        .alias("arpi"),
    )
