"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that publish (the profiles table, the channel report) write to the
target they are given, or to a fresh folder from ``default_output_dir``, and
return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlift.config import DEFAULT_CONFIG, STANDARD_MARKETS, STANDARD_PLATFORMS, LtvConfig
from cohortlift.functions.channels import normalize_channel as channel_of
from cohortlift.functions.segments import segment_label
from cohortlift.operators import approx, attribution, cohorts, curves, engagement, facts, lookups, outcomes, player_value, profiles, reshape, roi, spend, uplift
from cohortlift.plans import backfill
from cohortlift.plans.channel_report import ChannelReportPlan
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.plans.redrawn_plan import RedrawnPlan
from cohortlift.plans.storage import default_output_dir, materialize
from cohortlift.sources import activity_store, sinks
from cohortlift.sources.readers import load_sources, source_summary, utc_date

SEGMENT = ["country_name", "platform"]
LIVE_INPUTS = ("activity", "countries", "installs", "purchases", "guild_joins")


def _plan(spark: SparkSession, source_dir: str, config: LtvConfig, keys=None, inputs=LIVE_INPUTS) -> CohortPlan:
    return CohortPlan(load_sources(spark, source_dir, inputs), config, keys)


def _default_run_ts(config: LtvConfig) -> dt.datetime:
    """The run time stamped on published rows: the configured one (UTC if it names no zone), else the as-of day at midnight UTC."""
    if config.run_ts is not None:
        return config.run_ts if config.run_ts.tzinfo else config.run_ts.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.combine(config.as_of, dt.time(0), tzinfo=dt.timezone.utc)


# -- sources -------------------------------------------------------------------


def read_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and declared columns of each input; fails on a missing or uncastable column."""
    return source_summary(spark, source_dir)


def activity_store_update(spark: SparkSession, source_dir: str, store: str | None = None, daily: int = 3) -> DataFrame:
    """Bring the compact activity table in ``store`` up to date and return it.

    The last ``daily`` deliveries are merged one by one, as a job that runs every
    day does, and all older ones that the table lacks in one step before them.
    """
    activity = load_sources(spark, source_dir, ["activity"]).activity
    store = store or default_output_dir(spark, "activity_store")
    days = activity_store.delivered_days(activity).persist()
    try:
        first, last = days.agg(F.min("delivery"), F.max("delivery")).first()
        if last is not None:
            recent = [last - dt.timedelta(days=n) for n in reversed(range(daily))]
            activity_store.merge_deliveries(activity, store, first, last - dt.timedelta(days=daily), days)
            for day in recent:
                activity_store.merge_deliveries(activity, store, day, day, days)
    finally:
        days.unpersist()
    return activity_store.read_activity_store(spark, store)


# -- user level ------------------------------------------------------------------


def first_join_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity"])
    return profiles.first_join_date(s.activity)


def install_day_profile(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity", "countries"])
    return profiles.install_day_profile(s.activity, s.countries, config)


def valid_installs(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["installs"])
    return profiles.valid_installs(s.installs, config)


def normalize_channel(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Channel of every distinct attribution source, NULL included."""
    s = load_sources(spark, source_dir, ["installs"])
    sources = s.installs.select("campaign_source").distinct()
    return sources.select("campaign_source", channel_of(F.col("campaign_source"), config.channel_rules).alias("channel"))


def first_touch_attribution(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["installs"])
    return profiles.first_touch_attribution(s.installs, config)


def first_touch_one_per_user(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["installs"])
    return profiles.first_touch_one_per_user(s.installs, config)


def user_profiles(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _plan(spark, source_dir, config, inputs=("activity", "countries", "installs")).profiles


def installed_user_days(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity"])
    return facts.installed_user_days(s.activity)


def first_purchase_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir, ["purchases"])
    return facts.first_purchase_date(s.purchases)


def daily_user_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir, ["purchases"])
    return facts.daily_user_revenue(s.purchases)


def max_activity_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity"])
    return facts.max_activity_date(s.activity)


def country_lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity", "countries"])
    return lookups.country_lookup_join(s.activity, s.countries)


def user_day_facts(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    s = plan.sources
    return facts.user_day_facts(plan.profiles, s.activity, s.purchases, s.guild_joins, config)


# -- cohort tables ---------------------------------------------------------------


def daily_active_users(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity", "countries"])
    return cohorts.daily_active_users(s.activity, s.countries, config, SEGMENT)


def global_daily_active_users(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity"])
    return cohorts.global_daily_active_users(s.activity, config)


def rolling_active_users(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily, weekly and monthly active players per segment and day, and the daily share of the monthly ones."""
    s = load_sources(spark, source_dir, ["activity", "countries"])
    return engagement.rolling_active_users(s.activity, s.countries, SEGMENT, config.window_start, config.as_of)


def weekly_player_flow(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """New, retained, returned and lapsed players per segment and week."""
    s = load_sources(spark, source_dir, ["activity", "countries"])
    return engagement.weekly_player_flow(s.activity, s.countries, SEGMENT, config.window_start, config.as_of)


def retention_triangle(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs"))
    return cohorts.retention_triangle(plan.cells(), plan.keys)


def paid_only_retention(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs"))
    return cohorts.retention_triangle(plan.cells(), plan.keys, paid_only=True)


def organic_installs(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs"))
    return cohorts.organic_installs(plan.cells(), plan.keys)


def organic_revenue_curve(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return cohorts.revenue_curve(plan.cells(), plan.keys, "org_rev")


def paid_revenue_curve(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return cohorts.revenue_curve(plan.cells(), plan.keys, "paid_rev")


def zero_fill_matured(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue curves with matured empty cells set to 0 (maturity against the last purchase day)."""
    plan = _plan(spark, source_dir, config)
    last_purchase = plan.sources.purchases.agg(F.max(utc_date(F.col("purchase_ts"))).alias("max_purchase_date"))
    return cohorts.zero_fill_matured(plan.cells(), plan.keys, last_purchase)


def retained_by_day(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs"))
    return cohorts.retained_by_day(plan.cells(), plan.keys, config.alignment)


# -- uplift --------------------------------------------------------------------


def _uplift(spark: SparkSession, source_dir: str, config: LtvConfig) -> DataFrame:
    return _plan(spark, source_dir, config, inputs=("activity", "countries", "installs")).uplift


def organic_rate(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _uplift(spark, source_dir, config).select(*SEGMENT, "join_date", "org_installs", "dau", "rate")


def uplift_installs(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _uplift(spark, source_dir, config).select(*SEGMENT, "join_date", "retained", "uplift")


def calendar_aligned_uplift(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Uplift with returning users booked on their true calendar day."""
    return uplift_installs(spark, source_dir, config.with_(alignment="calendar"))


def uplift_share(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _uplift(spark, source_dir, config).select(*SEGMENT, "join_date", "share")


def effective_installs(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _uplift(spark, source_dir, config).select(*SEGMENT, "join_date", "installs", "effective")


def cohort_uplift_summary(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _uplift(spark, source_dir, config).select(
        *SEGMENT, "join_date", "installs", "org_installs", "dau", "retained", "uplift", "share"
    )


def attributed_organic_revenue(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return uplift.attributed_organic_revenue(plan.base_cells, plan.uplift, plan.base_keys)


def blended_revenue(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return plan.arpi.select(*plan.keys, "join_date", "age", "blended")


def cohort_arpi(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return plan.arpi.select(*plan.keys, "join_date", "age", "arpi")


def mask_immature(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return uplift.mask_immature(plan.arpi, plan.cells(), plan.keys)


# -- curves and fits -----------------------------------------------------------


def mean_arpi_curve(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    return _plan(spark, source_dir, config).mean_curve


def ranked_curve(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.ranked_curve(plan.mean_curve, plan.keys)


def age_indexed_curve(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.age_indexed_curve(plan.mean_curve, plan.keys)


def fit_segment_curves(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return plan.fits.select(*plan.keys, "a", "b", "c", "sse", "n_points")


def segment_curve_diagnostics(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.curve_diagnostics(plan.fits, plan.points, plan.keys, config.fit_bounds)


def ltv_forecast(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.curve_forecast(plan.fits, plan.keys, 1, config.forecast_horizon)


def ltv_intervals(
    spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG, redraws: int = 200, seed: int = 7
) -> DataFrame:
    """Predicted lifetime value of each segment at ages 7, 30, 90 and 365 with its 90% interval.

    The whole model is repeated on redrawn players; the same seed gives the same rows.
    """
    plan = RedrawnPlan(load_sources(spark, source_dir, LIVE_INPUTS), config, redraws, seed)
    return plan.intervals([7, 30, 90, 365], 0.9)


def ltv_profiles(
    spark: SparkSession,
    source_dir: str,
    config: LtvConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Flagship: fit every segment's lifetime-value curve and append one row per segment.

    The rows of this run are appended to ``target`` in one write (rows
    already there stay) and returned, also where an earlier run had the same
    ``run_ts``.
    """
    plan = _plan(spark, source_dir, config)
    rows = materialize(plan.ltv_profiles(_default_run_ts(config)), "ltv_profiles")
    sinks.append_profiles(rows, target or default_output_dir(spark, "ltv_profiles"))
    return rows


def ltv_profiles_reference_markets(
    spark: SparkSession,
    source_dir: str,
    config: LtvConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """The flagship for the nine standard reporting markets on Android and iOS only."""
    return ltv_profiles(
        spark,
        source_dir,
        config.with_(markets=STANDARD_MARKETS, platforms=STANDARD_PLATFORMS),
        target,
    )


def ltv_profiles_by_channel(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Curve per country, platform and acquisition channel; organic figures stay per segment."""
    plan = _plan(spark, source_dir, config, keys=[*SEGMENT, "channel"])
    return plan.fits.select(*SEGMENT, "channel", "b", "c", "n_points")


# -- display forms ---------------------------------------------------------------


def retention_triangle_wide(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cohort: label, installs and d1..d<horizon> active users.

    The label is the smallest country code among the cohort's users, '_',
    platform (NULL when the code is NULL).
    """
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs"))
    ages = list(range(config.horizon + 1))
    names = ["installs"] + [f"d{a}" for a in ages[1:]]
    wide = reshape.triangle_wide(cohorts.retention_triangle(plan.cells(), plan.keys), plan.keys, "active", ages, names)
    codes = plan.profiles.groupBy(*plan.keys, "join_date").agg(F.min("country_code").alias("country_code"))
    labelled = wide.join(codes, [*plan.keys, "join_date"], "left")
    return labelled.select(
        segment_label(F.col("country_code"), F.col("platform")).alias("label"), *plan.keys, "join_date", *names
    ).orderBy("join_date", *plan.keys)


def arpi_triangle_wide(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cohort with ARPI at ages 0..horizon in columns d0..d<horizon>."""
    plan = _plan(spark, source_dir, config)
    ages = list(range(config.horizon + 1))
    return reshape.triangle_wide(plan.arpi, plan.keys, "arpi", ages, [f"d{a}" for a in ages])


def triangle_transpose(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort ARPI with ages as rows and cohort dates as columns, per segment."""
    plan = _plan(spark, source_dir, config)
    return reshape.transpose_cohorts(plan.arpi.select(*plan.keys, "join_date", "age", "arpi"), plan.keys, "arpi")


# -- cohort curves of the channel report ----------------------------------------------


def distinct_ranked_cohort_curve(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.distinct_ranked_cohort_curve(plan.arpi, plan.keys)


def fit_cohort_curves(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tiered bounded Gompertz fit of every cohort's own ranked ARPI curve."""
    return _plan(spark, source_dir, config).cohort_fits.drop("converged")


def coefficient_table(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.coefficient_table(plan.cohort_fits, plan.keys)


def forecast_arpi(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config)
    return curves.forecast_arpi(plan.arpi, plan.cohort_fits, plan.keys, config.forecast_horizon, config.forecast_age_shift)


# -- spend and the channel report --------------------------------------------------


def daily_channel_spend(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["ad_spend"])
    return spend.daily_channel_spend(s.ad_spend, config)


def spend_date_spine(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend per network on every cohort date (all segments), 0 where the network spent nothing."""
    s = load_sources(spark, source_dir, ["ad_spend", "activity", "countries", "installs"])
    plan = CohortPlan(s, config)
    dates = plan.profiles.select("join_date")
    return spend.spend_date_spine(spend.daily_channel_spend(s.ad_spend, config), dates)


def channel_retention(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Retention triangle per segment and channel, for channels that have spend."""
    s = load_sources(spark, source_dir, ["ad_spend", "activity", "countries", "installs"])
    plan = CohortPlan(s, config)
    kept = spend.channels_with_spend(plan.profiles, spend.daily_channel_spend(s.ad_spend, config), config)
    keys = [*SEGMENT, "channel"]
    units = facts.profile_units(kept, keys, None)
    udays = facts.unit_days(units, s.activity, None, config)
    totals = materialize(cohorts.cohort_age_totals(udays, keys), "cohort_totals")
    cells = cohorts.cohort_cells(totals, keys, plan.max_date, config)
    return cohorts.retention_triangle(cells, keys)


def _report(spark: SparkSession, source_dir: str, config: LtvConfig, inputs=LIVE_INPUTS) -> ChannelReportPlan:
    s = load_sources(spark, source_dir, (*inputs, "ad_spend"))
    return ChannelReportPlan(s, config, CohortPlan(s, config).profiles)


def adjusted_cpi(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend per effective install (installs plus credited uplift) per channel and cohort date."""
    return _report(spark, source_dir, config, ("activity", "countries", "installs")).cohorts.select(
        "channel", "join_date", "spend", "installs", "uplift", "effective", "acpi"
    )


def roi_at_horizons(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _report(spark, source_dir, config)
    return roi.roi_at_horizons(r.forecast, r.cohorts, ["channel"], config.roi_ages)


def payback_day(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _report(spark, source_dir, config)
    return roi.payback_day(r.forecast, r.cohorts, ["channel"])


def current_yield(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _report(spark, source_dir, config)
    return roi.current_yield(r.forecast, r.cohorts, ["channel"])


def net_of_fee_metrics(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """ROI, payback and yield recomputed on ARPI scaled by the store-fee factor."""
    return _report(spark, source_dir, config).net_of_fee()


def channel_report(
    spark: SparkSession,
    source_dir: str,
    config: LtvConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Write the channel report over ``target`` (replacing it) and return what was written, newest day first."""
    rows = _report(spark, source_dir, config).metrics()
    target = target or default_output_dir(spark, "channel_report")
    sinks.overwrite_report(rows, target)
    return sinks.read_back(spark, target).orderBy(F.desc("date"), "channel_name")


def channel_report_text(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """The channel report for reading: dollar amounts and percentages as text, newest day first."""
    return _report(spark, source_dir, config).formatted().orderBy(F.desc("date"), "channel_name")


# -- outcomes ------------------------------------------------------------------------


def cohort_age_coverage(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohorts per segment and age, those that reached it, and those with an ARPI there."""
    plan = _plan(spark, source_dir, config)
    return curves.age_coverage(plan.arpi, plan.cells(), plan.keys, config.horizon)


def milestone_conversion(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of new players with a first purchase or a guild by each age, per segment."""
    plan = _plan(spark, source_dir, config)
    s = plan.sources
    return outcomes.milestone_conversion(plan.profiles, s.purchases, s.guild_joins, plan.max_date, plan.keys, config)


def campaign_return(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend, installs, cost per install and return on spend of each ad campaign."""
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs", "purchases", "ad_spend"))
    return outcomes.campaign_return(plan.profiles, plan.sources.purchases, plan.sources.ad_spend, plan.max_date, config)


def attribution_comparison(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net revenue credited to each campaign by the buyers' first and by their last ad touch."""
    s = load_sources(spark, source_dir, ["installs", "purchases"])
    return attribution.attribution_comparison(s.installs, s.purchases, config)


def revenue_bridge(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Booked purchases reconciled with the revenue the cohort model uses."""
    plan = _plan(spark, source_dir, config)
    s = plan.sources
    known = materialize(plan.profiles, "profiles")
    days = facts.user_day_facts(known, s.activity, s.purchases, s.guild_joins, config)
    return outcomes.revenue_bridge(known, s.activity, s.purchases, s.guild_joins, days, config)


def player_value_forecast(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected 30-day revenue of every new player from their first seven days; logs its error on players it was not fitted on."""
    plan = _plan(spark, source_dir, config)
    players = player_value.early_players(plan.profiles, plan.sources.activity, plan.sources.purchases, plan.max_date)
    forecast = materialize(player_value.player_value_forecast(players), "player_value")
    logging.getLogger(__name__).info("30-day revenue of players unknown to the model: %s", player_value.forecast_error(forecast).first())
    return forecast


def revenue_outlook(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net revenue expected on each of the next 90 days from players already acquired."""
    plan = _plan(spark, source_dir, config)
    return outcomes.revenue_outlook(plan.fits, plan.uplift, plan.keys, config.as_of)


def forecast_backtest(
    spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG, cut: dt.date = dt.date(2024, 3, 31)
) -> DataFrame:
    """How well curves fitted on ``cut`` predicted what the same cohorts have brought since."""
    new = _plan(spark, source_dir, config)
    old = CohortPlan(backfill.as_of_view(new.sources, cut), config.with_(as_of=cut))
    return outcomes.forecast_backtest(new.arpi, old.arpi, old.fits, old.cohort_fits, new.keys, cut)


# -- approximate counts ------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    s = load_sources(spark, source_dir, ["activity", "countries"])
    return approx.approx_daily_active_users(s.activity, s.countries, config, SEGMENT)


def approx_retention_triangle(spark: SparkSession, source_dir: str, config: LtvConfig = DEFAULT_CONFIG) -> DataFrame:
    plan = _plan(spark, source_dir, config, inputs=("activity", "countries", "installs"))
    return approx.approx_retention_triangle(plan.profiles, plan.sources.activity, plan.max_date, SEGMENT, config)


# -- backfill --------------------------------------------------------------------


def ltv_profiles_backfill(
    spark: SparkSession,
    source_dir: str,
    config: LtvConfig = DEFAULT_CONFIG,
    first: dt.date = dt.date(2024, 4, 1),
    last: dt.date = dt.date(2024, 4, 30),
    target: str | None = None,
) -> DataFrame:
    """Profiles recomputed for each as-of day in [first, last], one append per day."""
    s = load_sources(spark, source_dir, LIVE_INPUTS)
    target = target or default_output_dir(spark, "ltv_profiles_backfill")
    return backfill.backfill_profiles(spark, s, config, first, last, target)
