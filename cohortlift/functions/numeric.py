"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double quotient; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(col: Column, scale: int = 0) -> Column:
    """Round halves to the even neighbour (0.5 -> 0, 1.5 -> 2, 2.5 -> 2)."""
    return F.bround(col.cast("double"), scale)


def dollars(col: Column, digits: int = 2) -> Column:
    """Display text of an amount, e.g. ``$1,234.50``; NULL stays NULL."""
    return F.when(col.isNotNull(), F.concat(F.lit("$"), F.format_number(col.cast("double"), digits)))


def percent(col: Column, digits: int = 1) -> Column:
    """Display text of a ratio as a percentage, e.g. 0.253 gives ``25.3%``; NULL stays NULL."""
    return F.when(col.isNotNull(), F.concat(F.format_number(col.cast("double") * 100, digits), F.lit("%")))
