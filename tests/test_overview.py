import os

import pytest
from market_rows import bars, ts
from marketlens.operators.series import latest_momentum
from marketlens.plans import queries

RUN = ts(2022, 1, 8)


def test_momentum_fills_missing_closes_and_takes_the_last_rows(spark):
    rows = bars(spark, [("2022-01-03", 10.0, "A", RUN), ("2022-01-04", None, "A", RUN), ("2022-01-05", 12.0, "A", RUN),
                        ("2022-01-06", 6.0, "A", RUN), ("2022-01-06", 5.0, "B", RUN), ("2022-01-07", None, "A", RUN),
                        ("2022-01-07", 9.0, "A", RUN)])
    assert dict(latest_momentum(rows).collect()) == {"A": pytest.approx((0 + 0.2 - 0.5 + 0.5 + 0) / 5), "B": None}
    assert dict(latest_momentum(rows, 2).collect())["A"] == pytest.approx(0.25)
