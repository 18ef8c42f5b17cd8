"""What a new player will have brought after 30 days, told from the first seven.

The forecast is a linear one, fitted by least squares. Each player's comes
from a model that was fitted without them, so nothing they did later can
reach it, and its error is that on players unknown to the model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.plans.storage import materialize
from cohortlift.sources.readers import utc_date

EARLY, LATE = 7, 30

#: Players are dealt into this many parts; each part's forecast comes from the others.
PARTS = 5


def early_players(profiles: DataFrame, activity: DataFrame, purchases: DataFrame, max_date: DataFrame) -> DataFrame:
    """Players who joined at least seven days before the last day of activity.

    d7_net and d30_net are the net of all purchases up to that many days after
    joining, copies of a purchase once; d30_net is NULL where those days have
    not passed. n_days and n_purchases count active days and purchases up to day 7.
    """
    players = profiles.select("user_id", "join_date").distinct().filter(F.date_add("join_date", EARLY) <= max_date.scalar())
    players = materialize(players, "players")
    until = lambda day, n: F.col(day) <= F.date_add("join_date", n)
    bought = purchases.join(players, "user_id").withColumn("day", utc_date(F.col("purchase_ts"))).filter(until("day", LATE))
    net = lambda n: F.coalesce(F.sum(F.when(until("day", n), F.col("net"))), F.lit(0)).cast("decimal(28,2)")
    spent = bought.dropDuplicates(["purchase_id"]).groupBy("user_id").agg(
        net(EARLY).alias("d7_net"), net(LATE).alias("d30_net"), F.count_if(until("day", EARLY)).alias("n_purchases")
    )
    first, last = (players.agg(f("join_date")).scalar() for f in (F.min, F.max))
    played = (
        activity.filter(F.col("activity_date").between(first, F.date_add(last, EARLY)))
        .select("user_id", "activity_date").distinct().join(players, "user_id")
        .filter((F.col("activity_date") >= F.col("join_date")) & until("activity_date", EARLY))
        .groupBy("user_id").agg(F.count("*").alias("n_days"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    known = F.date_add("join_date", LATE) <= max_date.scalar()
    return players.join(spent, "user_id", "left").join(played, "user_id", "left").select(
        "user_id", "join_date", zero("d7_net").cast("decimal(28,2)").alias("d7_net"),
        F.when(known, zero("d30_net")).cast("decimal(28,2)").alias("d30_net"),
        zero("n_days").alias("n_days"), zero("n_purchases").alias("n_purchases"),
    )


def _signals() -> list[Column]:
    """What the forecast is a weighted sum of."""
    net, days = F.col("d7_net").cast("double"), F.col("n_days").cast("double")
    return [F.lit(1.0), net, days, net * days, F.col("n_purchases").cast("double")]


def _weights(players: DataFrame) -> np.ndarray:
    """Least-squares weights for each part of the players, fitted on all others.

    Only sums of products leave Spark, one row for each part.
    """
    later = (F.col("d30_net") - F.col("d7_net")).cast("double")
    x = _signals()
    columns = [*x, later]
    products = [F.sum(a * b) for a in x for b in columns]
    rows = players.filter("d30_net is not null").groupBy("part").agg(F.array(*products).alias("sums")).collect()
    sums = np.zeros((PARTS, len(x), len(columns)))
    for row in rows:
        sums[row["part"]] = np.reshape(row["sums"], sums.shape[1:])
    others = np.stack([np.delete(sums, part, axis=0).sum(axis=0) for part in range(PARTS)])
    # Scaled to equal size, and drawn towards no effect by the weight of one player.
    size = np.sqrt(np.maximum(np.einsum("pii->pi", others[:, :, :-1]), 1e-12))
    count = np.maximum(others[:, :1, :1], 1)
    scaled = others[:, :, :-1] / size[:, :, None] / size[:, None, :] + np.eye(len(x)) / count
    return np.linalg.solve(scaled, (others[:, :, -1] / size)[:, :, None])[:, :, 0] / size


def player_value_forecast(players: DataFrame) -> DataFrame:
    """``early_players`` with expected_d30_net: d7_net plus what such players bring until day 30."""
    players = materialize(players.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")), "early_players")
    weights = _weights(players)
    of_part = lambda k: F.element_at(F.array(*(F.lit(float(w)) for w in weights[:, k])), F.col("part") + 1)
    later = sum((of_part(k) * x for k, x in enumerate(_signals())), F.lit(0.0))
    return players.select("user_id", "join_date", "d7_net", "d30_net", (F.col("d7_net").cast("double") + later).alias("expected_d30_net"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: players whose day 30 is known, the forecast's mean squared error over them, and that of a plain guess.

    The plain guess adds the same mean amount to everyone's d7_net.
    """
    known = forecast.filter("d30_net is not null")
    square = F.pow(F.col("d30_net").cast("double") - F.col("expected_d30_net"), F.lit(2))
    return known.agg(
        F.count("*").alias("n_players"), F.avg(square).alias("mean_squared_error"),
        F.var_pop((F.col("d30_net") - F.col("d7_net")).cast("double")).alias("plain_guess_error"),
    )
