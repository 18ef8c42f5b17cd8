"""Redrawn curves against the plain model on players who were really repeated (all rows are made up for the tests)."""

import datetime as dt
import random

import pytest

from cohortlift.config import DEFAULT_CONFIG
from cohortlift.operators.resampling import draws
from cohortlift.plans.cohort_plan import CohortPlan
from cohortlift.plans.redrawn_plan import RedrawnPlan
from tests.fixtures import act, buy, frames, install

REDRAWS, SEED = 3, 5


def players(n):
    rng, found = random.Random(3), []
    for i in range(n):
        joined = rng.randint(1, 8)
        ages = [0] + [a for a in range(1, 12 - joined) if rng.random() < 0.6]
        bought = [(joined + a, rng.randint(1, 900) / 100) for a in ages if rng.random() < 0.5]
        found.append((f"p{i}", joined, ages, bought, rng.random() < 0.5))
    return found


def inputs(spark, copies):
    """Inputs in which each player comes as often as copies says, every time as a player of their own."""
    # Someone outside all segments plays on the last day, so that it is the same in all inputs.
    activity, installs, purchases = act("elsewhere", 1, [11], code="ZZ"), [], []
    for user, joined, ages, bought, paid in players(150):
        for k in range(copies[user]):
            name = f"{user}-{k}"
            activity += act(name, joined, ages)
            installs += [install(name, joined)] if paid else []
            purchases += [buy(len(purchases) + j, name, day, net) for j, (day, net) in enumerate(bought)]
    return frames(spark, activity, [("US", "United States")], installs, purchases)


def curve(frame):
    return {(r.country_name, r.platform, r.age): pytest.approx(r.mean_arpi, rel=1e-9) for r in frame.collect()}


@pytest.mark.parametrize("options", [{}, {"alignment": "calendar", "paid_only": True, "zero_fill": True}])
def test_a_redraw_equals_the_model_on_repeated_players(spark, options):
    config = DEFAULT_CONFIG.with_(as_of=dt.date(2024, 4, 12), **options)
    once = inputs(spark, {p[0]: 1 for p in players(150)})
    redrawn = RedrawnPlan(once, config, REDRAWS, SEED).mean_curve
    group = {r.user: r.g for r in spark.sql("select concat('p', id) as user, cast(pmod(xxhash64(concat('p', id, '-0')), 4096) as int) as g from range(150)").collect()}
    for redraw in (0, 2):
        repeated = inputs(spark, {user: int(draws(REDRAWS, SEED)[g, redraw]) for user, g in group.items()})
        expected = curve(CohortPlan(repeated, config).mean_curve)
        assert len(expected) > 5 and curve(redrawn.filter(f"redraw = {redraw}")) == expected


def test_intervals_hold_the_prediction_of_a_steady_segment(spark):
    plan = RedrawnPlan(inputs(spark, {p[0]: 1 for p in players(150)}), DEFAULT_CONFIG.with_(as_of=dt.date(2024, 4, 12)), 20, SEED)
    rows = plan.intervals([7, 30], 0.9).collect()
    assert sorted(r.age for r in rows) == [7, 30]
    assert all(0 < r.low <= r.high for r in rows)
