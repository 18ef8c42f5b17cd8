"""Redrawn players: the cohort model as it would turn out if other players of the same kind had come.

Players are dealt by a hash of their id into groups, and each redraw takes as
many groups as there are, with replacement. With a few players a group is
nearly one player. With many, the sums per group are all that a redraw needs,
so its cost stops growing with the data.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.config import LtvConfig

GROUPS = 4096

#: Sums per segment, cohort day and age. Daily active users are ``active`` at age -1.
MEASURES = ("active", "paid_active", "org_active", "org_cents", "org_n", "paid_cents", "paid_n")


def player_group(user_id: Column) -> Column:
    """Group of a player, the same in every table."""
    return F.pmod(F.xxhash64(user_id), F.lit(GROUPS)).cast("int")


@lru_cache(maxsize=2)
def draws(redraws: int, seed: int) -> np.ndarray:
    """How often each redraw takes each group, as (group, redraw); redraw 0 is the data as it is."""
    taken = np.random.default_rng(seed).multinomial(GROUPS, np.full(GROUPS, 1 / GROUPS), redraws).T
    return np.hstack([np.ones((GROUPS, 1)), taken]).astype(float)


def mean_curves(day: np.ndarray, age: np.ndarray, sums: np.ndarray, last_day: int, config: LtvConfig) -> np.ndarray:
    """Mean ARPI per age from 0 to the horizon and redraw, NaN where no cohort has one.

    ``sums`` holds the measures of each redraw for every (day, age). The steps are
    those of ``cohort_cells``, ``cohort_uplift``, ``cohort_arpi`` and
    ``mean_arpi_curve``, for all redraws at once.
    """
    start, days, redraws = day.min(), np.ptp(day) + 1, sums.shape[2]
    cells = np.zeros((len(MEASURES), days, config.horizon + 1, redraws))
    inside = (age >= 0) & (age <= config.horizon)
    cells[:, day[inside] - start, age[inside]] = sums[inside].transpose(1, 0, 2)
    dau = np.zeros((days, redraws))
    dau[day[age == -1] - start] = sums[age == -1, 0]
    active, paid_active, org_active, org_cents, org_n, paid_cents, paid_n = cells
    counted = paid_active if config.paid_only else active
    present, every = active[:, 0] > 0, np.arange(redraws)
    first, newest = present.argmax(axis=0), days - 1 - present[::-1].argmax(axis=0)

    # The earliest cohort's returning players are booked on their day, the others' a day before it.
    back = 0 if config.alignment == "calendar" else 1
    retained = np.zeros((days + config.horizon + 1, redraws))
    for k in range(1, config.horizon + 1):
        retained[k - back : k - back + days] += counted[:, k]
        if back:
            retained[first + k - 1, every] -= counted[first, k, every]
            retained[first + k, every] += counted[first, k, every]
    with np.errstate(divide="ignore", invalid="ignore"):
        rate = np.where(dau > 0, org_active[:, 0] / dau, np.nan)
        uplift = np.rint(rate * retained[:days])
        share = np.where(org_active[:, 0] > 0, uplift / org_active[:, 0], np.nan)
        mature = (last_day - start - np.arange(days))[:, None, None] >= np.arange(config.horizon + 1)[:, None]

        def revenue(cents: np.ndarray, n: np.ndarray) -> np.ndarray:
            empty = 0.0 if config.zero_fill else np.nan
            return np.where(mature, np.where(n.cumsum(axis=1) > 0, cents.cumsum(axis=1) / 100, empty), np.nan)

        blended = revenue(org_cents, org_n) * share[:, None] + revenue(paid_cents, paid_n)
        arpi = blended / (counted[:, 0] + uplift + config.epsilon)[:, None]
        arpi = np.where((present & (np.arange(days)[:, None] != newest))[:, None], arpi, np.nan)
        return np.nansum(arpi, axis=0) / (~np.isnan(arpi)).sum(axis=0)


def redrawn_mean_curves(sums: DataFrame, keys: list[str], last_day: dt.date, config: LtvConfig, redraws: int, seed: int) -> DataFrame:
    """(keys, redraw, age, mean_arpi) from MEASURES per keys, day (as a number), age and ``player_group``.

    A task holds one cohort's groups, or one segment's sums for all redraws;
    neither grows with the number of players.
    """
    named = ", ".join(f"`{k}` {sums.schema[k].dataType.simpleString()}" for k in keys)
    last = (last_day - dt.date(1970, 1, 1)).days

    def redraw(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("age")
        group, age = table["player_group"].to_numpy(), table["age"].to_numpy()
        values = np.stack([table[m].to_numpy() for m in MEASURES]).astype(float)
        first = np.flatnonzero(np.append(True, age[1:] != age[:-1]))
        taken = draws(redraws, seed)
        found = [(values[:, a:b] @ taken[group[a:b]]).tobytes() for a, b in zip(first, np.append(first[1:], len(age)), strict=True)]
        return table.select([*keys, "day", "age"]).take(pa.array(first)).append_column("sums", pa.array(found, pa.binary()))

    def curves(table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table["sums"].to_pylist())).reshape(len(table), len(MEASURES), redraws + 1)
        mean = mean_curves(table["day"].to_numpy(), table["age"].to_numpy(), found, last, config)
        age, number = np.nonzero(~np.isnan(mean[1:]))
        segment = table.select(keys).take(pa.array(np.zeros(len(age), np.int64)))
        columns = [pa.array(number, pa.int32()), pa.array(age + 1, pa.int32()), pa.array(mean[age + 1, number])]
        return pa.table([*segment.columns, *columns], names=[*keys, "redraw", "age", "mean_arpi"])

    drawn = sums.groupBy(*keys, "day").applyInArrow(redraw, f"{named}, day int, age int, sums binary")
    return drawn.groupBy(*keys).applyInArrow(curves, f"{named}, redraw int, age int, mean_arpi double")
