"""Declared schemas of the six inputs.

Every column is nullable.  Money is DECIMAL(18,2) so that sums are exact;
dates are UTC calendar days; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    # one row per user and active day, as logged
    "activity": T.StructType(
        [
            T.StructField("activity_date", T.DateType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("join_date", T.DateType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("platform", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    # country code lookup, codes in any letter case
    "countries": T.StructType(
        [
            T.StructField("country_code", T.StringType()),
            T.StructField("country_name", T.StringType()),
        ]
    ),
    # attribution events of the tracking provider
    "installs": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("install_ts", T.TimestampType()),
            T.StructField("app_id", T.StringType()),
            T.StructField("attribution", T.StringType()),
            T.StructField("campaign_source", T.StringType()),
            T.StructField("campaign_name_id", T.StringType()),
            T.StructField("campaign_group_id", T.StringType()),
            T.StructField("campaign_name", T.StringType()),
            T.StructField("source_app", T.StringType()),
            T.StructField("creative", T.StringType()),
            T.StructField("os", T.StringType()),
        ]
    ),
    # store transactions; refunds are negative rows
    "purchases": T.StructType(
        [
            T.StructField("purchase_id", T.LongType()),
            T.StructField("purchase_ts", T.TimestampType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("gross", MONEY),
            T.StructField("net", MONEY),
        ]
    ),
    # guild membership events
    "guild_joins": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("guild_join_date", T.DateType()),
        ]
    ),
    # daily cost per campaign from the ad networks
    "ad_spend": T.StructType(
        [
            T.StructField("spend_date", T.DateType()),
            T.StructField("campaign_name", T.StringType()),
            T.StructField("ad_network", T.StringType()),
            T.StructField("platform", T.StringType()),
            T.StructField("spend", MONEY),
            T.StructField("app_id", T.StringType()),
        ]
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
