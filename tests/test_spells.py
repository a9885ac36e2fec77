import datetime as dt

import numpy as np
import pytest

from marketlens.operators.spells import strong_dates, trend_spells

START = dt.date(2021, 1, 1)


def refitted(day, price, days=60, min_dates=30, min_r2=0.85):
    found = []
    for i, d in enumerate(day):
        y = price[:i + 1][day[:i + 1] >= d - days]
        strong = len(y) >= min_dates and len(set(y)) > 1
        found.append(bool(strong and np.corrcoef(np.arange(len(y)), y)[0, 1] > min_r2 ** 0.5))
    return np.array(found)


@pytest.mark.parametrize("level", [5.0, 1e5])
def test_running_sums_equal_a_fit_of_each_window(level):
    r = np.random.default_rng(3)
    for drift in (0, 0.02, 0.1):
        day = np.cumsum(r.choice([1, 1, 1, 3, 20], 900, p=[.4, .3, .2, .08, .02]))
        price = level + np.round(np.abs(np.cumsum(r.normal(drift, 0.3, 900))), 2)
        price[300:420] = price[300]
        assert (strong_dates(day, price, 60, 30, 0.85) == refitted(day, price)).all()
        assert (strong_dates(day[:500], price[:500], 60, 30, 0.85) == strong_dates(day, price, 60, 30, 0.85)[:500]).all()


def test_spells_of_made_up_prices(spark):
    """UP rises to the end, TURN rises and then falls, FLAT never moves, NEW has too few dates."""
    prices = {"UP": [10.0 + i for i in range(50)], "TURN": [10.0 + i for i in range(40)] + [50.0 - 9 * i for i in range(5)],
              "FLAT": [7.0] * 50, "NEW": [1.0 + i for i in range(29)]}
    rows = [(s, START + dt.timedelta(days=i), p) for s, ps in prices.items() for i, p in enumerate(ps)]
    found = {r.stock: r for r in trend_spells(spark.createDataFrame(rows, "stock string, date date, close double")).collect()}
    assert set(found) == {"UP", "TURN"}
    up, turn = found["UP"], found["TURN"]
    assert (up.start_date, up.end_date, up.dates) == (START + dt.timedelta(days=29), START + dt.timedelta(days=49), 21)
    assert up.ongoing and not turn.ongoing and up.growth == pytest.approx(59 / 39 - 1)
    assert turn.start_price == 39 and turn.end_date >= START + dt.timedelta(days=39)
    assert trend_spells(spark.createDataFrame([], "stock string, date date, close double")).count() == 0
