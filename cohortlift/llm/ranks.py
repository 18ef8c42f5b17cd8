"""Exact running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window holds, on average.
BIN_ROWS = 5_000


def running_total(
    df: DataFrame, groups: list[str], position: str, order: list[str], value: Column, out: str, rows: int
) -> DataFrame:
    """df with out: the sum of value over the rows before each row of its group.

    position, in [0, 1), rises with order and spreads the rows evenly. Rows are
    dealt to bins of positions; a bin's window starts from the sum of the bins
    before it. groups hold no nulls; rows is about how many rows df has.
    """
    bins = max(1, rows // BIN_ROWS)
    binned = df.withColumn("__bin", F.least(F.floor(F.col(position) * bins), F.lit(bins - 1))).withColumn("__value", value)
    sums = binned.groupBy(*groups, "__bin").agg(F.sum("__value").alias("__sum"))
    before = Window.partitionBy(*groups).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*groups, "__bin", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*groups, "__bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
        .join(offsets, [*groups, "__bin"])
        .withColumn(out, F.col("__offset") + F.col("__within"))
        .drop("__bin", "__value", "__within", "__offset")
    )


def shuffled_position(seed: int, *columns: str | Column) -> Column:
    """A repeatable random position in [0, 1) for each row."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / float(1 << 52)


def group_key(column: str) -> Column:
    """The column as text without nulls; null differs from every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
