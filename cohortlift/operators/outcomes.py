"""What players and campaigns brought: milestones, campaign returns, the link
from booked to modelled revenue, the revenue still to come and how well
earlier forecasts held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig
from cohortlift.functions.curves import gompertz_value
from cohortlift.functions.numeric import safe_divide
from cohortlift.operators.facts import day_block, day_blocks, first_purchase_date, guild_multiplicity
from cohortlift.operators.profiles import first_join_date
from cohortlift.operators.spend import spend_rows
from cohortlift.sources.readers import utc_date

MONEY = "decimal(28,2)"
TOTAL = "decimal(38,2)"


def milestone_conversion(
    profiles: DataFrame, purchases: DataFrame, guild_joins: DataFrame, max_date: DataFrame, keys: list[str], config: LtvConfig
) -> DataFrame:
    """Share of a segment's users who bought something or joined a guild by each age.

    An age counts the users who have reached it, active or not.  Each user
    gives a mark for having joined, and one for each milestone reached; marks
    are counted by age first, so only counts are spread over the later ages.
    """
    guild = guild_joins.groupBy("user_id").agg(F.min("guild_join_date").alias("guild_join_date"))
    users = (
        profiles.select("user_id", "join_date", *keys).distinct()
        .join(first_purchase_date(purchases), "user_id", "left")
        .join(guild, "user_id", "left")
    )

    def mark(kind: str, date: str):
        age = F.datediff(date, "join_date")
        return F.struct(F.lit(kind).alias("kind"), F.when(age > 0, age).when(age <= 0, 0).alias("at"))

    marks = users.select(
        *keys,
        F.least(F.datediff(max_date.scalar(), F.col("join_date")), F.lit(config.max_age)).alias("reached"),
        F.inline(F.array(mark("users", "join_date"), mark("payers", "first_purchase_date"), mark("guild_members", "guild_join_date"))),
    ).where("at <= reached")
    counted = marks.groupBy(*keys, "reached", "kind", "at").count()
    by_age = counted.withColumn("age", F.explode(F.sequence("at", "reached")))
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)).alias(kind)
    return (
        by_age.groupBy(*keys, "age")
        .agg(total("users"), total("payers"), total("guild_members"))
        .withColumns({"payer_share": safe_divide(F.col("payers"), F.col("users")), "guild_share": safe_divide(F.col("guild_members"), F.col("users"))})
    )


def unique_purchases(purchases: DataFrame) -> DataFrame:
    """Every purchase once, with ``n_rows``, the number of rows that report it."""
    return purchases.groupBy("purchase_id", "user_id", utc_date(F.col("purchase_ts")).alias("purchase_date"), "gross", "net").agg(
        F.count("*").alias("n_rows")
    )


def campaign_return(
    profiles: DataFrame, purchases: DataFrame, ad_spend: DataFrame, max_date: DataFrame, config: LtvConfig
) -> DataFrame:
    """Cost and revenue of each campaign, with the return on its spend at the ages ``config.roi_ages``.

    Revenue at an age counts only users who have reached it, and is compared
    with the spend of the days on which they could have joined.
    """
    ages = config.roi_ages
    last = max_date.scalar()
    spent = (
        spend_rows(ad_spend, config)
        .where((F.col("spend_date") >= F.lit(config.window_start)) & F.col("campaign_name").isNotNull())
        .withColumn("old", F.datediff(last, F.col("spend_date")))
        .groupBy("campaign_name")
        .agg(F.sum("spend").alias("spend"), *[F.sum(F.when(F.col("old") >= n, F.col("spend"))).alias(f"d{n}_spend") for n in ages])
    )
    users = profiles.where("campaign_name is not null").select("campaign_name", "user_id", "join_date").distinct()
    bought = (
        users.select("user_id", "join_date").distinct().join(unique_purchases(purchases), "user_id")
        .withColumn("age", F.datediff("purchase_date", "join_date"))
        .groupBy("user_id")
        .agg(*[F.sum(F.when(F.col("age") <= n, F.col("net"))).alias(f"d{n}") for n in ages])
    )
    brought = (
        users.join(bought, "user_id", "left")
        .withColumn("old", F.datediff(last, F.col("join_date")))
        .groupBy("campaign_name")
        .agg(F.count("*").alias("installs"), *[F.sum(F.when(F.col("old") >= n, F.col(f"d{n}"))).alias(f"d{n}_revenue") for n in ages])
    )
    money = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY)
    return spent.join(brought, "campaign_name", "full").select(
        "campaign_name",
        money("spend").alias("spend"),
        F.coalesce("installs", F.lit(0)).cast("bigint").alias("installs"),
        safe_divide(money("spend"), F.coalesce("installs", F.lit(0))).alias("cpi"),
        *[money(f"d{n}_revenue").alias(f"d{n}_revenue") for n in ages],
        *[safe_divide(money(f"d{n}_revenue"), money(f"d{n}_spend")).alias(f"d{n}_roas") for n in ages],
    )


def revenue_bridge(
    profiles: DataFrame, activity: DataFrame, purchases: DataFrame, guild_joins: DataFrame, facts: DataFrame, config: LtvConfig
) -> DataFrame:
    """Eight steps from booked purchases to the revenue in ``facts``, the user-day table.

    Each purchase is lost at the first rule that applies to it.  What remains
    is counted again for every row that repeats the purchase, then for every
    profile and guild row of the user.  The last step is summed over the
    user-day table itself, so it checks the seven before it.
    """
    rows = profiles.groupBy("user_id").agg(F.first("join_date").alias("join_date"), F.count("*").alias("n_profiles"))
    joined = first_join_date(activity).select("user_id", F.col("join_date").alias("first_join"))
    bought = unique_purchases(purchases)
    active = F.getbit("bits", F.pmod(F.unix_date("purchase_date"), F.lit(64))) == 1
    step = (
        F.when(F.col("first_join") < F.lit(config.window_start), "older_user")
        .when(F.col("n_profiles").isNull(), "no_profile")
        .when(~F.coalesce(active, F.lit(False)), "inactive_day")
        .when(F.datediff("purchase_date", "join_date") > config.max_age, "late_age")
        .otherwise("kept")
    )
    judged = (
        bought.join(joined, "user_id", "left").join(rows, "user_id", "left")
        .join(guild_multiplicity(guild_joins), "user_id", "left")
        .withColumn("block", day_block("purchase_date")).join(day_blocks(activity), ["user_id", "block"], "left")
        .select("gross", "net", "n_rows", (F.col("n_profiles") * F.coalesce("n_guild_rows", F.lit(1))).alias("n_facts"), step.alias("step"))
    )
    one = F.lit(1)
    kept = F.col("step") == "kept"
    parts = [("booked", F.lit(True), one)]
    parts += [(name, F.col("step") == name, F.lit(-1)) for name in ("older_user", "no_profile", "inactive_day", "late_age")]
    parts += [("copies", kept, F.col("n_rows") - 1), ("repeated_facts", kept, F.col("n_rows") * (F.col("n_facts") - 1))]
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)
    sums = judged.agg(
        *[
            F.struct(
                F.lit(i).alias("position"), F.lit(name).alias("step"),
                *[total(F.when(applies, F.col(c) * times)).alias(c) for c in ("gross", "net")],
            ).alias(name)
            for i, (name, applies, times) in enumerate(parts, 1)
        ]
    )
    modelled = facts.agg(total(F.col("gross")).alias("gross"), total(F.col("net")).alias("net"))
    return sums.select(F.inline(F.array(*[name for name, _, _ in parts]))).unionByName(
        modelled.select(F.lit(len(parts) + 1).alias("position"), F.lit("modelled").alias("step"), "gross", "net")
    )


def revenue_outlook(fits: DataFrame, uplift: DataFrame, keys: list[str], as_of: dt.date, days: int = 90) -> DataFrame:
    """Revenue expected on each of the ``days`` days after ``as_of`` from the cohorts acquired so far.

    A cohort brings what its segment's curve gains that day, times its
    effective installs.
    """
    def reached(age):
        return F.when(age >= 1, gompertz_value(F.col("a"), F.col("b"), F.col("c"), age.cast("double"))).otherwise(0.0)

    cohorts = uplift.where("effective is not null").select(*keys, "join_date", "effective")
    ahead = (
        fits.select(*keys, "a", "b", "c").join(cohorts, keys, "left")
        .withColumn("day", F.explode(F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=days)))))
        .withColumn("age", F.datediff("day", "join_date"))
    )
    gained = F.col("effective") * (reached(F.col("age")) - reached(F.col("age") - 1))
    return ahead.groupBy(*keys, "day").agg(
        F.coalesce(F.sum(gained), F.lit(0.0)).alias("expected_net"), F.count("effective").alias("n_cohorts")
    )


def forecast_backtest(
    arpi: DataFrame, old_arpi: DataFrame, old_fits: DataFrame, old_cohort_fits: DataFrame, keys: list[str], cut: dt.date
) -> DataFrame:
    """Curves fitted at ``cut`` against the revenue per install that the same cohorts have reached since.

    Three predictions for each cell: by the segment's curve, by the cohort's
    own, and by the cohort's own read one day further on.
    """
    group = [*keys, "join_date"]
    cells = (
        arpi.where("arpi is not null and age >= 1").where(F.date_add("join_date", F.col("age")) > F.lit(cut))
        .select(*group, "age", "arpi").join(old_arpi.select(*group).distinct(), group, "left_semi")
    )
    curve = lambda df, on, name: df.select(*on, F.struct("a", "b", "c").alias(name))
    at = lambda fit, age: gompertz_value(F.col(f"{fit}.a"), F.col(f"{fit}.b"), F.col(f"{fit}.c"), age.cast("double"))
    model = lambda name, fit, age: F.struct(F.lit(name).alias("model"), at(fit, age).alias("predicted"))
    age = F.col("age")
    predicted = (
        cells.join(curve(old_fits, keys, "segment_fit"), keys, "left")
        .join(curve(old_cohort_fits.where("tier != 'too_small'"), group, "cohort_fit"), group, "left")
        .select(*keys, "arpi", F.inline(F.array(
            model("segment", "segment_fit", age), model("cohort", "cohort_fit", age), model("cohort_shifted", "cohort_fit", age + 1)
        )))
        .where("predicted is not null")
    )
    return predicted.groupBy(*keys, "model").agg(
        F.count("*").alias("n_cells"),
        F.avg("arpi").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg(F.abs(F.col("predicted") - F.col("arpi"))).alias("mae"),
    )
