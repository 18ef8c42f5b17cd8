"""Bounded least-squares fit of y = A*exp(-B*C^ln(x)) for one small curve.

This is the per-group helper behind the Spark fit operators: each call sees
one segment's or cohort's curve (at most a few hundred points) inside an
``applyInPandas`` task.

Method.  For fixed (B, C) the model is linear in A, so A is solved in closed
form and clipped to its bounds.  A coarse lattice over the (B, C) box gives
starting points; damped Gauss-Newton steps polish each one.  A parameter that
a step pushes against its bound is left out of that step, since the
parameters are strongly correlated and the optimum often lies on a bound.
The same is done with each parameter held on each of its bounds, and the
best of all solutions is returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortlift.config import FitBounds


@dataclass(frozen=True)
class FitResult:
    a: float
    b: float
    c: float
    sse: float
    n_points: int
    converged: bool


def gompertz(x: np.ndarray, a: float, b: float, c: float) -> np.ndarray:
    """A*exp(-B*C^ln(x))."""
    return a * np.exp(-b * np.power(c, np.log(x)))


def _residuals(t: np.ndarray, y: np.ndarray, p: np.ndarray):
    ct = np.power(p[2], t)
    g = np.exp(-p[1] * ct)
    f = p[0] * g
    return y - f, f, g, ct


def _best_a(g: np.ndarray, y: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Closed-form A for each row of ``g`` (shape [k, n]), clipped to [lo, hi]."""
    if lo == hi:
        return np.full(g.shape[0], lo)
    gg = np.einsum("kn,kn->k", g, g)
    gy = g @ y
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(gg > 0, gy / gg, lo)
    return np.clip(a, lo, hi)


def _step(jac, r, grad, damping, p, free, lo, hi):
    """Damped Gauss-Newton step; parameters whose step would leave the box stay on their bound."""
    low, high = p <= lo, p >= hi
    moving = free & ~(low & (grad <= 0)) & ~(high & (grad >= 0))
    step = np.zeros(3)
    while moving.any():
        # Columns of length 1, since the parameters differ by orders of magnitude.
        length = np.maximum(np.linalg.norm(jac[:, moving], axis=0), 1e-300)
        damped = np.vstack([jac[:, moving] / length, np.sqrt(damping) * np.eye(len(length))])
        step[:] = 0.0
        step[moving] = np.linalg.lstsq(damped, np.append(r, np.zeros(len(length))), rcond=None)[0] / length
        outward = moving & ((low & (step < 0)) | (high & (step > 0)))
        if not outward.any():
            break
        moving &= ~outward
        step[:] = 0.0
    return step


def _inside(p, step, lo, hi):
    """The point at the end of ``step``, or where it first meets a bound."""
    with np.errstate(divide="ignore", invalid="ignore"):
        room = np.where(step > 0, (hi - p) / step, np.where(step < 0, (lo - p) / step, np.inf))
    length = min(1.0, room.min())
    end = np.clip(p + length * step, lo, hi)
    return np.where(room <= length, np.where(step > 0, hi, lo), end)


def _descend(t, y, start, free, lo, hi):
    """Least-squares point reached from ``start`` by changing the ``free`` parameters: (p, sse, converged).

    Every accepted step lowers the error, and the search ends when no step
    does so by more than rounding.  Converged means that the error's slope is
    then flat in every parameter that is not held by a bound.
    """
    p = np.clip(np.asarray(start, dtype=float), lo, hi)
    r, f, g, ct = _residuals(t, y, p)
    sse, damping = float(r @ r), 1e-3
    while True:
        jac = np.stack([g, -f * ct, -f * p[1] * t * ct / p[2]], axis=1)
        grad = jac.T @ r
        gain = 0.0
        while damping < 1e16:
            step = _step(jac, r, grad, damping, p, free, lo, hi)
            if not step.any():
                break
            end = _inside(p, step, lo, hi)
            rn, fn, gn, ctn = _residuals(t, y, end)
            now = float(rn @ rn)
            if now < sse:
                gain, sse = sse - now, now
                p, r, f, g, ct = end, rn, fn, gn, ctn
                damping = max(damping / 10, 1e-15)
                break
            damping *= 10
        if gain <= 1e-15 * sse:
            break
    slope = np.abs(grad) / np.maximum(np.linalg.norm(jac, axis=0) * np.linalg.norm(y), 1e-300)
    held = ~free | ((p <= lo) & (grad <= 0)) | ((p >= hi) & (grad >= 0))
    return p, sse, bool((held | (slope <= 1e-6)).all())


def fit_gompertz(x, y, bounds: FitBounds, grid: int = 41) -> FitResult:
    """Least-squares (A, B, C) within ``bounds`` for the points (x, y), x > 0."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    keep = np.isfinite(x) & np.isfinite(y) & (x > 0)
    x, y = x[keep], y[keep]
    n = int(x.size)
    if n == 0:
        return FitResult(float("nan"), float("nan"), float("nan"), float("nan"), 0, False)
    t = np.log(x)
    lo = np.array([bounds.a_low, bounds.b_low, bounds.c_low])
    hi = np.array([bounds.a_high, bounds.b_high, bounds.c_high])
    free_all = hi > lo

    bs = np.linspace(lo[1], hi[1], grid) if free_all[1] else np.array([lo[1]])
    cs = np.linspace(lo[2], hi[2], grid) if free_all[2] else np.array([lo[2]])
    bb, cc = np.meshgrid(bs, cs, indexing="ij")
    bb, cc = bb.ravel(), cc.ravel()
    g = np.exp(-bb[:, None] * np.power(cc[:, None], t[None, :]))
    aa = _best_a(g, y, lo[0], hi[0])
    res = y[None, :] - aa[:, None] * g
    sse_grid = np.einsum("kn,kn->k", res, res)
    order = np.argsort(sse_grid, kind="stable")

    candidates = [_descend(t, y, (aa[i], bb[i], cc[i]), free_all, lo, hi) for i in order[:3]]
    # Each parameter in turn held on each of its bounds, from the best lattice point there.
    for dim in np.flatnonzero(free_all):
        free = free_all.copy()
        free[dim] = False
        for bound in (lo[dim], hi[dim]):
            if dim == 0:
                there = np.full(len(bb), True)
                res = y[None, :] - bound * g
                errors = np.einsum("kn,kn->k", res, res)
            else:
                there = np.isclose((bb, cc)[dim - 1], bound)
                errors = sse_grid
            i = np.flatnonzero(there)[np.argmin(errors[there])]
            start = np.array([aa[i], bb[i], cc[i]])
            start[dim] = bound
            candidates.append(_descend(t, y, start, free, lo, hi))
    # From the best of them with every parameter free, so that a bound holds only what the error pushes against it.
    candidates.append(_descend(t, y, min(candidates, key=lambda c: c[1])[0], free_all, lo, hi))
    p, sse, converged = min(reversed(candidates), key=lambda c: c[1])
    return FitResult(float(p[0]), float(p[1]), float(p[2]), float(sse), n, converged)
