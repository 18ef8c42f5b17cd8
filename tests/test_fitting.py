"""The bounded Gompertz fit on curves with known answers."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest

from cohortlift.config import NORMAL_FIT_BOUNDS, SEGMENT_FIT_BOUNDS, FitBounds
from cohortlift.operators.curves import coefficient_table, fit_cohort_curves, fit_segment_curves
from cohortlift.operators.fitting import fit_gompertz, gompertz

X = np.arange(1, 98, dtype=float)


def test_recovers_interior_coefficients():
    r = fit_gompertz(X, gompertz(X, 40000, 12.2, 0.915), SEGMENT_FIT_BOUNDS)
    assert r.b == pytest.approx(12.2, abs=1e-7)
    assert r.c == pytest.approx(0.915, abs=1e-9)
    assert r.sse < 1e-12
    assert r.converged


def test_flat_low_curve_goes_to_upper_corner():
    r = fit_gompertz(X, np.full(97, 0.01), SEGMENT_FIT_BOUNDS)
    assert (r.b, r.c) == pytest.approx((13.0, 0.93))


def test_flat_high_curve_goes_to_lower_corner():
    r = fit_gompertz(X, np.full(97, 100.0), SEGMENT_FIT_BOUNDS)
    assert (r.b, r.c) == pytest.approx((11.0, 0.90))


def test_known_values_of_the_curve():
    got = gompertz(np.array([1, 7, 30, 90, 365.0]), 40000, 11.8, 0.92)
    assert got == pytest.approx([0.3002, 1.7576, 5.5312, 12.0402, 29.4200], abs=1e-4)


@pytest.mark.parametrize("seed", range(5))
def test_never_worse_than_a_dense_lattice(seed):
    rng = np.random.default_rng(seed)
    b0, c0 = rng.uniform(10.5, 13.5), rng.uniform(0.89, 0.935)
    y = gompertz(X, 40000, b0, c0) * (1 + 0.1 * rng.standard_normal(97))
    r = fit_gompertz(X, y, SEGMENT_FIT_BOUNDS)
    bb, cc = np.meshgrid(np.linspace(11, 13, 201), np.linspace(0.9, 0.93, 201), indexing="ij")
    pred = 40000 * np.exp(-bb[..., None] * np.power(cc[..., None], np.log(X)))
    lattice_best = ((y - pred) ** 2).sum(-1).min()
    assert r.sse <= lattice_best * (1 + 1e-9)
    assert 11 <= r.b <= 13 and 0.9 <= r.c <= 0.93


def test_free_amplitude_is_recovered_within_bounds():
    r = fit_gompertz(X, gompertz(X, 45000, 12.0, 0.92), NORMAL_FIT_BOUNDS)
    assert (r.a, r.b, r.c) == pytest.approx((45000, 12.0, 0.92), rel=1e-6)


def test_inverted_bounds_are_rejected():
    with pytest.raises(ValueError):
        FitBounds(20000, 20000, 14.5, 13.5, 0.94, 0.90)


@pytest.mark.parametrize("seed", range(8))
def test_free_amplitude_is_never_worse_than_a_fixed_one(seed):
    rng = np.random.default_rng(seed)
    for _ in range(25):
        x = np.arange(1, rng.integers(4, 99), dtype=float)
        y = gompertz(x, rng.uniform(30000, 60000), rng.uniform(10.5, 13.5), rng.uniform(0.88, 0.95))
        y = np.sort(y * (1 + 0.2 * rng.standard_normal(x.size)))
        r = fit_gompertz(x, y, NORMAL_FIT_BOUNDS)
        fixed = [fit_gompertz(x, y, replace(NORMAL_FIT_BOUNDS, a_low=a, a_high=a)).sse for a in (40000.0, 44000.0, 50000.0)]
        assert r.converged and r.sse <= min(fixed) * (1 + 1e-9)


def test_segment_fits_return_each_coefficient_under_its_name(spark):
    known = {"a": (12.4, 0.905), "b": (11.3, 0.925)}
    rows = [(k, int(x), float(gompertz(x, 40000, *bc))) for k, bc in known.items() for x in X]
    fits = fit_segment_curves(spark.createDataFrame(rows, "segment string, x int, y double"), ["segment"], SEGMENT_FIT_BOUNDS).collect()
    assert {r["segment"]: (r["b"], r["c"]) for r in fits} == {k: pytest.approx(bc, rel=1e-6) for k, bc in known.items()}
    assert all(r["a"] == 40000 and r["n_points"] == 97 for r in fits)


def test_cohort_fits_return_each_coefficient_under_its_name(spark):
    known = {1: (45000.0, 12.0, 0.92), 2: (20000.0, 14.2, 0.91)}
    day = lambda d: dt.date(2024, 4, d)
    # The second cohort stays below the low-value limit for its first ages.
    rows = [("s", day(d), int(x), float(gompertz(x, *abc))) for d, abc in known.items() for x in X[: 97 if d == 1 else 8]]
    points = spark.createDataFrame(rows, "segment string, join_date date, x int, y double")
    cohorts = spark.createDataFrame([("s", day(d)) for d in (1, 2, 3)], "segment string, join_date date")
    fits = {r["join_date"].day: r for r in fit_cohort_curves(points, cohorts, ["segment"]).collect()}
    assert [fits[d]["tier"] for d in (1, 2, 3)] == ["normal", "low_value", "too_small"]
    for d, abc in known.items():
        assert (fits[d]["a"], fits[d]["b"], fits[d]["c"]) == pytest.approx(abc, rel=1e-5)
    table = {(r["join_date"].day, r["component"]): r["value"] for r in coefficient_table(fit_cohort_curves(points, cohorts, ["segment"]), ["segment"]).collect()}
    assert [table[1, x] for x in "ABC"] == pytest.approx(known[1], rel=1e-5)
