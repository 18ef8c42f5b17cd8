"""Which campaigns get the credit for a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.operators.profiles import first_touch_attribution


def attribution_comparison(installs: DataFrame, purchases: DataFrame, config: LtvConfig) -> DataFrame:
    """Net revenue per campaign by the buyer's first touch, and by the last one at or before the purchase.

    The last touch may be of any kind, re-engagements included. Touches tied on
    time credit each distinct campaign in full. Copies of a purchase count once;
    purchases without a touch, or whose touch names no campaign, fall under NULL.
    """
    sales = (
        purchases.groupBy("purchase_id").agg(F.min(F.struct("user_id", "purchase_ts", "net")).alias("sale"))
        .groupBy("sale.user_id", F.col("sale.purchase_ts").alias("ts")).agg(F.coalesce(F.sum("sale.net"), F.lit(0)).alias("net"))
    )
    # Wrapped, as a set of plain names would lose NULL.
    campaigns = F.collect_set(F.struct("campaign_name")).alias("campaigns")
    firsts = first_touch_attribution(installs, config).groupBy("user_id").agg(campaigns)
    by_first = sales.groupBy("user_id").agg(F.sum("net").alias("first")).join(firsts, "user_id", "left")

    touches = installs.filter((F.col("app_id") == config.app_id) & F.col("install_ts").isNotNull() & (F.length("user_id") > 2))
    touched = touches.groupBy("user_id", F.col("install_ts").alias("ts")).agg(campaigns)
    # The touch in force at each purchase is carried forward along the user's time line.
    line = touched.unionByName(sales, allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy("ts", F.col("net").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_last = line.withColumn("campaigns", F.last("campaigns", ignorenulls=True).over(before)).filter(F.col("net").isNotNull())

    credits = by_first.select(F.explode_outer("campaigns").alias("to"), "first").unionByName(
        by_last.select(F.explode_outer("campaigns").alias("to"), F.col("net").alias("last")), allowMissingColumns=True
    )
    net = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    return credits.groupBy("to.campaign_name").agg(net("first").alias("first_touch_net"), net("last").alias("last_touch_net"))
