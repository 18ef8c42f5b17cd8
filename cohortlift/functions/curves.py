"""The bounded Gompertz curve used for lifetime value: y = A*exp(-B*C^ln(x))."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gompertz_value(a: Column, b: Column, c: Column, x: Column) -> Column:
    """A*exp(-B*C^ln(x)) with the natural logarithm; NULL for x <= 0."""
    return a * F.exp(-b * F.pow(c, F.ln(x)))


def format_decimal(col: Column, digits: int = 12) -> Column:
    """Plain decimal text of a double with at most ``digits`` decimals and no trailing zeros."""
    fixed = F.format_string(f"%.{digits}f", col)
    trimmed = F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def equation_text(a: Column, b: Column, c: Column, digits: int = 12) -> Column:
    """The fitted curve as text, e.g. ``40000*exp(-11.8*0.92^log(x))``."""
    return F.concat(
        format_decimal(a, digits),
        F.lit("*exp(-"),
        format_decimal(b, digits),
        F.lit("*"),
        format_decimal(c, digits),
        F.lit("^log(x))"),
    )
