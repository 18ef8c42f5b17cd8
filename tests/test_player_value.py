"""Early revenue of players worked out by hand, and the forecast on players it has not seen (all rows are made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cohortlift.operators.player_value import early_players, forecast_error, player_value_forecast
from tests.fixtures import UTC, frames


def bought(pid, user, day, net):
    return (pid, dt.datetime(2024, 1, 1, 23, 59, tzinfo=UTC) + dt.timedelta(days=day), user, None, None if net is None else Decimal(net))


def early(spark, joined, purchases, last=60):
    """joined: user and day of joining. Everyone plays on that day and the next."""
    date = lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)
    rows = [(date(d + k), u, date(d), "US", "iOS", dt.datetime(2024, 4, 1, tzinfo=UTC)) for u, d in joined for k in (0, 1)]
    s = frames(spark, activity=rows, purchases=purchases)
    profiles = spark.createDataFrame([(u, date(d), c) for u, d in joined for c in ("a", "b")], "user_id string, join_date date, channel string")
    return early_players(profiles, s.activity, s.purchases, spark.createDataFrame([(date(last),)], "max_date date"))


def test_early_players(spark):
    purchases = [
        bought(1, "a", 7, "5.00"), bought(1, "a", 7, "5.00"), bought(2, "a", 8, "2.00"), bought(3, "a", 30, "-1.50"), bought(4, "a", 31, "9.00"),
        bought(5, "b", 40, None), bought(6, "b", 41, "3.00"), bought(7, "stranger", 1, "7.00"),
    ]
    got = {r.user_id: tuple(r)[2:] for r in early(spark, [("a", 0), ("b", 40), ("c", 53), ("d", 54), ("e", 30)], purchases).collect()}
    zero = Decimal("0.00")
    assert got == {"a": (Decimal("5.00"), Decimal("5.50"), 2, 1), "b": (Decimal("3.00"), None, 2, 2), "c": (zero, None, 2, 0), "e": (zero, zero, 2, 0)}


def test_forecast_beats_the_plain_guess_and_ignores_own_later_days(spark):
    rng, joined, purchases = random.Random(1), [], []
    for i in range(600):
        joined.append((f"u{i}", rng.randint(0, 29)))
        if i % 3 == 0:
            early_net = rng.randint(100, 5000) / 100
            for day, net in ((3, early_net), (20, early_net * rng.uniform(0.8, 1.2))):
                purchases.append(bought(len(purchases), f"u{i}", joined[-1][1] + day, f"{net:.2f}"))
    forecast = player_value_forecast(early(spark, joined, purchases))
    error = forecast_error(forecast).first()
    assert error.n_players == 600 and error.mean_squared_error < 0.3 * error.plain_guess_error
    richer = purchases + [bought(len(purchases), "u0", joined[0][1] + 25, "100000.00")]
    of = lambda frame: {r.user_id: r.expected_d30_net for r in frame.collect()}
    before, after = of(forecast), of(player_value_forecast(early(spark, joined, richer)))
    assert after["u0"] == pytest.approx(before["u0"], rel=1e-9)
    assert max(abs(after[u] - before[u]) for u in before) > 1


def test_no_players_and_none_with_a_known_day_30(spark):
    assert player_value_forecast(early(spark, [], [])).count() == 0
    got = player_value_forecast(early(spark, [("a", 50)], [bought(1, "a", 51, "4.00")])).collect()
    assert [r.expected_d30_net for r in got] == [4.0]
