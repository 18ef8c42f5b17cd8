"""Segment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_label(code: Column, platform: Column) -> Column:
    """``<country code>_<platform>``; NULL when either part is NULL."""
    return F.concat(code.cast("string"), F.lit("_"), platform.cast("string"))
