"""Small dimension tables and the guarded broadcast used to join them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join strategy for the lookups is left to the planner: the country lookup
# is a few dozen rows, so both the static size estimate and the runtime size
# that adaptive execution measures fall far below the broadcast threshold,
# and a lookup that grew past it would be joined with a shuffle instead.


def country_code_pairs(countries: DataFrame) -> DataFrame:
    """(lookup_code, country_name) pairs: the lookup's codes upper-cased, repeats removed.

    An activity code matches every pair with the same ``lookup_code``; when
    two lookup codes differ only in case, both names stay.
    """
    return countries.select(
        F.upper("country_code").alias("lookup_code"), F.col("country_name")
    ).distinct()


def country_name_by_code(countries: DataFrame) -> DataFrame:
    """One name per upper-cased code: the smallest non-NULL name, else NULL.

    This is the name a (code, platform, name) ordering with NULLs last picks
    among the names a code matches.
    """
    return countries.groupBy(F.upper("country_code").alias("lookup_code")).agg(
        F.min("country_name").alias("country_name")
    )


def country_lookup_join(activity: DataFrame, countries: DataFrame) -> DataFrame:
    """Activity rows with the country name of the lookup (left join).

    Only the lookup's code is upper-cased and nothing is trimmed, so
    lower-case, unknown or NULL activity codes get a NULL name.  A row that
    matches two lookup rows appears once per match.
    """
    lookup = countries.select(F.upper("country_code").alias("lookup_code"), "country_name")
    joined = activity.join(lookup, activity["country_code"] == lookup["lookup_code"], "left")
    return joined.select(
        "activity_date", "user_id", "join_date", activity["country_code"], "platform", "country_name"
    )
