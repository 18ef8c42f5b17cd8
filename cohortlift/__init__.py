"""Cohort retention and lifetime-value analytics on Spark DataFrames.

The package turns raw game telemetry (daily activity, install attribution,
purchases, guild joins and ad spend) into install cohorts, retention
triangles, organic uplift, revenue-per-install curves, bounded Gompertz
lifetime-value fits and per-channel return-on-spend reports.  Every step is
a DataFrame transformation that handles all segments in one Spark plan.
"""

from cohortlift.config import LtvConfig

__all__ = ["LtvConfig"]
