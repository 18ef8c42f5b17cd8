"""Ad spend per day and network, and the dense date spine the channel report needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.functions.channels import alias_network


def spend_rows(ad_spend: DataFrame, config: LtvConfig) -> DataFrame:
    """Spend rows of the game with aliased network names; rows equal in every column kept count once."""
    return ad_spend.filter(F.col("app_id") == F.lit(config.app_id)).select(
        "spend_date",
        "campaign_name",
        alias_network(F.col("ad_network"), config.network_aliases).alias("ad_network"),
        "platform",
        "spend",
    ).distinct()


def daily_channel_spend(ad_spend: DataFrame, config: LtvConfig) -> DataFrame:
    """Spend of the game per day and network.

    Network names are aliased to the attribution vocabulary, rows equal in
    (day, campaign, network, platform, spend) count once, and the remaining
    spend values are summed exactly; a day and network whose values are all
    NULL gets 0.  Platform is summed over.
    """
    return (
        spend_rows(ad_spend, config)
        .groupBy("spend_date", "ad_network")
        .agg(F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("spend"))
    )


def spend_date_spine(spend: DataFrame, dates: DataFrame) -> DataFrame:
    """Spend for every (cohort date, network) pair, 0 where the network spent nothing that day.

    ``dates`` has one column ``join_date``.  The network list is a dimension
    of a few dozen names; it is gathered into one array value (a scalar
    subquery) and exploded on each date, so the spine is built without a
    pairwise join.
    """
    networks = spend.agg(F.sort_array(F.collect_set("ad_network"))).scalar()
    spine = dates.distinct().select("join_date", F.explode(networks).alias("ad_network"))
    by_day = spend.select(F.col("spend_date").alias("join_date"), "ad_network", "spend")
    return spine.join(by_day, ["join_date", "ad_network"], "left").select(
        "join_date", "ad_network", F.coalesce(F.col("spend"), F.lit(0).cast("decimal(28,2)")).alias("spend")
    )


def channels_with_spend(profiles: DataFrame, spend: DataFrame, config: LtvConfig) -> DataFrame:
    """Profile rows whose channel, aliased like the spend feed, is a network that has spend."""
    renamed = profiles.withColumn("channel", alias_network(F.col("channel"), config.network_aliases))
    networks = spend.select(F.col("ad_network").alias("channel")).distinct()
    return renamed.join(networks, "channel", "left_semi")
