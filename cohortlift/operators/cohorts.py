"""Cohort tables in long form: one row per segment, install date and age.

The expensive work is a single aggregate of unit-days by (keys, join_date,
age).  Everything after it touches at most ``cohorts x (horizon + 1)`` rows
per segment: the dense age grid, running revenue sums and maturity masks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.operators.facts import day_blocks, with_days
from cohortlift.operators.lookups import country_lookup_join

# Measures of the cohort cell table.
CELL_COUNTS = ("active", "paid_active", "org_active")


def cohort_age_totals(udays: DataFrame, keys: list[str]) -> DataFrame:
    """The one heavy aggregate: unit-days summed per (keys, join_date, age).

    Negative ages (activity before the install day) land in age 0 for
    revenue and are left out of the active counts.  Revenue is weighted by
    the fact-row multiplicities of ``profile_units``.
    """
    bucket = F.greatest(F.col("age"), F.lit(0))
    at_age = F.col("age") >= 0
    org_net = F.when(F.col("org_weight") > 0, F.col("net") * F.col("org_weight"))
    paid_net = F.when(F.col("paid_weight") > 0, F.col("net") * F.col("paid_weight"))
    return udays.groupBy(*keys, "join_date", bucket.alias("age_bucket")).agg(
        F.count(F.when(at_age, 1)).alias("active"),
        F.count(F.when(at_age & (F.col("paid_weight") > 0), 1)).alias("paid_active"),
        F.count(F.when(at_age & (F.col("org_weight") > 0), 1)).alias("org_active"),
        F.sum(org_net).alias("org_net"),
        F.count(org_net).alias("org_n"),
        F.sum(paid_net).alias("paid_net"),
        F.count(paid_net).alias("paid_n"),
    ).withColumnRenamed("age_bucket", "age")


def cohort_cells(grouped: DataFrame, keys: list[str], tmax: DataFrame | Column, config: LtvConfig, reached: bool = False) -> DataFrame:
    """Dense (keys, join_date, age 0..horizon) table with every live cohort measure.

    ``grouped`` is the output of ``cohort_age_totals``; it should be a
    materialized table, since it is read twice (grid and values).  ``tmax`` is the
    latest activity date: a table of one value, or a column made from ``keys``.
    With ``reached`` only the ages that a cohort has reached get a row.

    active        distinct users of the cohort active at exactly that age
    paid_active   the same, for users with a paid first touch
    org_active    the same, for users with an organic first touch
    org_rev       cumulative organic net revenue over ages <= age (negative ages
                  fold into age 0); NULL before the cohort reaches the age
                  (max_date - join_date < age) or while no net value entered
    paid_rev      the same for paid users
    maturity      max_date - join_date
    first_cohort, newest_cohort   whether the cohort is its segment's earliest / latest
    """
    # Every cohort has its install-day row at age 0, so the age-0 cells list the
    # cohorts without a separate distinct.
    # A maturity cut-off of one value is computed once, as a scalar subquery.
    last = tmax if isinstance(tmax, Column) else tmax.scalar()
    oldest = F.least(F.datediff(last, "join_date"), F.lit(config.horizon)) if reached else F.lit(config.horizon)
    grid = grouped.filter(F.col("age") == 0).select(*keys, "join_date", F.explode(F.sequence(F.lit(0), oldest)).alias("age"))
    dense = grid.join(grouped, [*keys, "join_date", "age"], "left").withColumn("max_date", last)
    # The segment-wide window comes first: its partitioning by the segment keys
    # also serves the per-cohort running sums, so both share one exchange.
    segment = Window.partitionBy(*keys) if keys else None
    running = (
        Window.partitionBy(*keys, "join_date")
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    maturity = F.datediff("max_date", "join_date")
    mature = maturity >= F.col("age")
    if keys:
        flagged = dense.select(
            "*",
            (F.col("join_date") == F.min("join_date").over(segment)).alias("first_cohort"),
            (F.col("join_date") == F.max("join_date").over(segment)).alias("newest_cohort"),
        )
    else:
        # No segment keys: the bounds are two global values, scalar subqueries
        # instead of a window over one partition.
        first_date = grouped.agg(F.min("join_date")).scalar()
        newest_date = grouped.agg(F.max("join_date")).scalar()
        flagged = dense.select(
            "*",
            (F.col("join_date") == first_date).alias("first_cohort"),
            (F.col("join_date") == newest_date).alias("newest_cohort"),
        )
    return flagged.select(
        *keys,
        "join_date",
        F.col("age").cast("int").alias("age"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CELL_COUNTS],
        F.when(mature & (F.sum("org_n").over(running) > 0), F.sum("org_net").over(running))
        .cast("decimal(38,2)")
        .alias("org_rev"),
        F.when(mature & (F.sum("paid_n").over(running) > 0), F.sum("paid_net").over(running))
        .cast("decimal(38,2)")
        .alias("paid_rev"),
        maturity.alias("maturity"),
        "first_cohort",
        "newest_cohort",
    )


def retention_triangle(cells: DataFrame, keys: list[str], paid_only: bool = False) -> DataFrame:
    """Distinct active users per cohort and age (all channels, or paid users only)."""
    measure = "paid_active" if paid_only else "active"
    return cells.select(*keys, "join_date", "age", F.col(measure).alias("active"))


def organic_installs(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct organic users of each cohort active on their install day."""
    return cells.filter(F.col("age") == 0).select(*keys, "join_date", F.col("org_active").alias("org_installs"))


def revenue_curve(cells: DataFrame, keys: list[str], which: str) -> DataFrame:
    """Cumulative organic (``org_rev``) or paid (``paid_rev``) revenue totals by age."""
    return cells.select(*keys, "join_date", "age", which)


def zero_fill_matured(cells: DataFrame, keys: list[str], last_purchase_date: DataFrame) -> DataFrame:
    """Revenue curves with a NULL cell set to 0 once the cohort has reached that age.

    Maturity here is measured against the latest purchase date
    (``last_purchase_date`` has one row and one column, the date; it is read
    as a scalar subquery).
    """
    mature = F.datediff(last_purchase_date.scalar(), F.col("join_date")) >= F.col("age")
    return cells.select(
        *keys,
        "join_date",
        "age",
        F.when(F.col("org_rev").isNull() & mature, F.lit(0).cast("decimal(38,2)")).otherwise(F.col("org_rev")).alias("org_rev"),
        F.when(F.col("paid_rev").isNull() & mature, F.lit(0).cast("decimal(38,2)")).otherwise(F.col("paid_rev")).alias("paid_rev"),
    )


def fill_matured_revenue(cells: DataFrame) -> DataFrame:
    """Cells with a NULL revenue set to 0 once the cohort has reached that age (maturity >= age)."""
    mature = F.col("maturity") >= F.col("age")
    zero = F.lit(0).cast("decimal(38,2)")
    return cells.withColumns(
        {
            "org_rev": F.when(F.col("org_rev").isNull() & mature, zero).otherwise(F.col("org_rev")),
            "paid_rev": F.when(F.col("paid_rev").isNull() & mature, zero).otherwise(F.col("paid_rev")),
        }
    )


def segment_activity(activity: DataFrame, countries: DataFrame, config: LtvConfig, keys: list[str]) -> DataFrame:
    """Activity rows of the trailing window that belong to a configured segment."""
    rows = country_lookup_join(activity.filter(F.col("activity_date") >= F.lit(config.window_start)), countries)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    if config.markets is not None:
        rows = rows.filter(F.col("country_name").isin(list(config.markets)))
    if config.platforms is not None:
        rows = rows.filter(F.col("platform").isin(list(config.platforms)))
    return rows


def users_by_day(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct users per ``keys`` and ``activity_date``; a user's days cross the network as bits, not as rows."""
    return with_days(day_blocks(rows, *keys)).groupBy(*keys, "activity_date").agg(F.count("user_id").alias("dau"))


def daily_active_users(activity: DataFrame, countries: DataFrame, config: LtvConfig, keys: list[str]) -> DataFrame:
    """Exact distinct users per segment and day over the trailing window.

    The segment comes from the activity row itself (its country name via the
    lookup and its platform), so users outside every cohort count too and a
    user active in two countries counts in both.
    """
    return users_by_day(segment_activity(activity, countries, config, keys), keys)


def global_daily_active_users(activity: DataFrame, config: LtvConfig) -> DataFrame:
    """Exact distinct users per day over all countries and platforms."""
    return users_by_day(activity.filter(F.col("activity_date") >= F.lit(config.window_start)), [])


def retained_by_day(
    cells: DataFrame, keys: list[str], alignment: str = "reference", measure: str = "active", dates: DataFrame | None = None
) -> DataFrame:
    """Returning cohort users booked per calendar day.

    active(c, k) for k >= 1 is booked on day c + k - o.  With
    ``alignment='reference'`` o is 0 for a segment's earliest cohort and 1 for
    every other (the classic triangle rotation's one-day shift); with ``'calendar'`` o is
    always 0.  One row per segment and cohort date, or per row of ``dates``
    (keys and join_date) if given; 0 when nothing is booked.
    """
    if alignment == "reference":
        offset = F.when(F.col("first_cohort"), 0).otherwise(1)
    else:
        offset = F.lit(0)
    booked = (
        cells.filter(F.col("age") >= 1)
        .select(*keys, F.date_add("join_date", (F.col("age") - offset).cast("int")).alias("day"), measure)
        .groupBy(*keys, "day")
        .agg(F.sum(measure).alias("retained"))
    )
    if dates is None:
        dates = cells.filter(F.col("age") == 0).select(*keys, "join_date")
    joined = dates.join(
        booked.withColumnRenamed("day", "join_date"), [*keys, "join_date"], "left"
    )
    return joined.select(*keys, "join_date", F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))
