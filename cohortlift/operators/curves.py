"""Lifetime-value curves: mean ARPI by age, training points, fits and forecasts.

Fits run per group with ``applyInPandas``: a segment's curve has at most
``horizon`` points and a cohort's at most ``horizon + 1``, so every group is
small whatever the size of the input tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.config import (
    LOW_VALUE_FIT_BOUNDS,
    LOW_VALUE_MAX_ARPI,
    NORMAL_FIT_BOUNDS,
    FitBounds,
)
from cohortlift.functions.curves import gompertz_value
from cohortlift.operators.fitting import fit_gompertz


def mean_arpi_curve(arpi: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    """Unweighted mean of cohort ARPI at each age 1..horizon, skipping NULL cells."""
    return (
        arpi.filter((F.col("age") >= 1) & (F.col("age") <= horizon) & F.col("arpi").isNotNull())
        .groupBy(*keys, "age")
        .agg(F.avg("arpi").alias("mean_arpi"), F.count("arpi").alias("n_cohorts"))
    )


def age_coverage(arpi: DataFrame, cells: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    """How well each age of the mean curve is supported, for ages 1..horizon.

    Per segment and age: its cohorts, those old enough to have reached the
    age, and those with an ARPI there, which are the ones the mean averages.
    """
    maturity = cells.filter(F.col("age") == 0).select(*keys, "join_date", "maturity")
    return (
        arpi.filter((F.col("age") >= 1) & (F.col("age") <= horizon))
        .join(maturity, [*keys, "join_date"])
        .groupBy(*keys, "age")
        .agg(
            F.count("*").alias("n_cohorts"),
            F.count_if(F.col("maturity") >= F.col("age")).alias("n_reached"),
            F.count("arpi").alias("n_with_value"),
        )
    )


def ranked_curve(mean_curve: DataFrame, keys: list[str]) -> DataFrame:
    """Mean ARPI values sorted ascending (ties by age); x is the position from 1."""
    order = Window.partitionBy(*keys).orderBy("mean_arpi", "age")
    return mean_curve.select(
        *keys,
        F.row_number().over(order).cast("int").alias("x"),
        F.col("mean_arpi").alias("y"),
        F.col("age").cast("int").alias("age"),
    )


def age_indexed_curve(mean_curve: DataFrame, keys: list[str]) -> DataFrame:
    """Curve points indexed by true age instead of value rank."""
    return mean_curve.select(*keys, F.col("age").cast("int").alias("x"), F.col("mean_arpi").alias("y"))


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _spread_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition fit groups over the default parallelism.

    The fit input is small in bytes but each group costs a solver run;
    without an explicit partition count adaptive execution would merge it
    into one or two partitions and run every fit in one Python worker.  The
    grouped call that follows reuses this partitioning.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def fit_segment_curves(points: DataFrame, keys: list[str], bounds: FitBounds, min_points: int = 3) -> DataFrame:
    """Bounded least-squares Gompertz fit of each group's (x, y) points.

    One row per group with at least ``min_points`` points: a, b, c, the
    error ``sse``, ``n_points`` and whether the solver converged.
    """
    schema = T.StructType(
        _key_fields(points, keys)
        + [
            T.StructField("a", T.DoubleType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("c", T.DoubleType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("n_points", T.LongType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    key_list = list(keys)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["x", "y"])
        if len(pdf) < min_points:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        r = fit_gompertz(pdf["x"].to_numpy(float), pdf["y"].to_numpy(float), bounds)
        row = {k: pdf[k].iloc[0] for k in key_list}
        row.update(a=r.a, b=r.b, c=r.c, sse=r.sse, n_points=r.n_points, converged=r.converged)
        return pd.DataFrame([row])

    return _spread_groups(points.select(*keys, "x", "y"), keys).groupBy(*keys).applyInPandas(fit_group, schema)


def curve_diagnostics(fits: DataFrame, points: DataFrame, keys: list[str], bounds: FitBounds, tol: float = 1e-6) -> DataFrame:
    """Fit quality per group: points, error, RMSE, whether b or c sits on a bound, largest y."""
    max_y = points.groupBy(*keys).agg(F.max("y").alias("max_y"))

    def on(col: str, lo: float, hi: float):
        return (F.abs(F.col(col) - lo) <= tol) | (F.abs(F.col(col) - hi) <= tol)

    return fits.join(max_y, keys, "left").select(
        *keys,
        "n_points",
        "sse",
        F.sqrt(F.col("sse") / F.col("n_points")).alias("rmse"),
        on("b", bounds.b_low, bounds.b_high).alias("b_on_bound"),
        on("c", bounds.c_low, bounds.c_high).alias("c_on_bound"),
        "max_y",
    )


def curve_forecast(fits: DataFrame, keys: list[str], first_age: int, last_age: int) -> DataFrame:
    """Predicted cumulative ARPI a*exp(-b*c^ln(age)) for each group and age in range."""
    ages = fits.select(*keys, "a", "b", "c", F.explode(F.sequence(F.lit(first_age), F.lit(last_age))).alias("age"))
    return ages.select(
        *keys,
        F.col("age").cast("int").alias("age"),
        gompertz_value(F.col("a"), F.col("b"), F.col("c"), F.col("age").cast("double")).alias("predicted"),
    )


def distinct_ranked_cohort_curve(arpi: DataFrame, keys: list[str]) -> DataFrame:
    """Per cohort: its distinct non-NULL ARPI values sorted ascending, x the position from 1."""
    values = arpi.filter(F.col("arpi").isNotNull()).select(*keys, "join_date", F.col("arpi").alias("y")).distinct()
    order = Window.partitionBy(*keys, "join_date").orderBy("y")
    return values.select(*keys, "join_date", F.row_number().over(order).cast("int").alias("x"), "y")


def fit_cohort_curves(
    points: DataFrame,
    cohorts: DataFrame,
    keys: list[str],
    low_value: FitBounds = LOW_VALUE_FIT_BOUNDS,
    normal: FitBounds = NORMAL_FIT_BOUNDS,
    low_value_max: float = LOW_VALUE_MAX_ARPI,
) -> DataFrame:
    """Tiered fit of every cohort's own ranked curve.

    Tiers, tested in order: at most 2 points is ``too_small`` (a = b = c = 0);
    largest y <= ``low_value_max`` is ``low_value``; otherwise ``normal``,
    where A is also free.  ``cohorts`` lists every cohort, so cohorts without
    any point come out as too small.  Only cohorts with a curve reach Python.
    ``converged`` is NULL where nothing was fitted.
    """
    group = [*keys, "join_date"]
    schema = T.StructType(
        _key_fields(points, group)
        + [
            T.StructField("tier", T.StringType()),
            T.StructField("a", T.DoubleType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("c", T.DoubleType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
        tier, bounds = ("low_value", low_value) if y.max() <= low_value_max else ("normal", normal)
        r = fit_gompertz(x, y, bounds)
        row = {k: pdf[k].iloc[0] for k in group}
        row.update(tier=tier, a=r.a, b=r.b, c=r.c, sse=r.sse, converged=r.converged)
        return pd.DataFrame([row])

    usable = _spread_groups(points.select(*group, "x", "y").dropna(subset=["x", "y"]), group)
    curves = usable.withColumn("n", F.count("*").over(Window.partitionBy(*group))).where("n > 2").drop("n")
    fitted = curves.groupBy(*group).applyInPandas(fit_group, schema)
    return cohorts.select(*group).join(fitted, group, "left").select(
        *group,
        F.coalesce("tier", F.lit("too_small")).alias("tier"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("a", "b", "c")],
        "sse",
        "converged",
    )


def coefficient_table(fits: DataFrame, keys: list[str]) -> DataFrame:
    """Cohort fit coefficients in long form: one row per cohort and component A, B, C."""
    return fits.select(*keys, "join_date", "a", "b", "c").unpivot(
        [*keys, "join_date"], [F.col("a").alias("A"), F.col("b").alias("B"), F.col("c").alias("C")], "component", "value"
    )


def forecast_arpi(arpi: DataFrame, fits: DataFrame, keys: list[str], horizon: int, age_shift: int = 0) -> DataFrame:
    """ARPI per cohort for ages 0..horizon: observed cells kept, others from the cohort's curve.

    The curve uses ln of the age plus age_shift; it is 0 at age 0 and for too-small
    cohorts. Curves are fitted to places counted from 1, which age 0 takes, so a
    shift of 1 reads them where they were fitted.  ``observed`` tells which rule applied.
    """
    group = [*keys, "join_date"]
    grid = fits.select(*group, "tier", "a", "b", "c", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("age"))
    cells = arpi.select(*group, "age", F.col("arpi").alias("cell"))
    joined = grid.join(cells, [*group, "age"], "left")
    curve = F.when((F.col("age") == 0) | (F.col("tier") == "too_small"), F.lit(0.0)).otherwise(
        gompertz_value(F.col("a"), F.col("b"), F.col("c"), (F.col("age") + age_shift).cast("double"))
    )
    return joined.select(
        *group,
        F.col("age").cast("int").alias("age"),
        F.coalesce(F.col("cell"), curve).alias("arpi"),
        F.col("cell").isNotNull().alias("observed"),
    )
