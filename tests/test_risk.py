"""Value at risk of a few made-up holdings, worked out by hand."""

import datetime as dt

import pytest

from emberlake.operators import risk

DAY_MS = 86_400_000
FIRST = 1709251200000  # 2024-03-01 00:00:00 UTC


def test_losses_of_replayed_days(spark):
    prices = {"KRON": {0: 10.0, 1: 5.0, 3: 10.0, 4: 8.0}, "VELA": {3: 4.0, 4: 5.0}, "USDT": {0: 1.0, 1: 0.5}, "ZERO": {0: 0.0, 4: 1.0}}
    ticks = [(s, p, 1.0, p, FIRST + d * DAY_MS, i) for s, days in prices.items() for i, (d, p) in enumerate(days.items())]
    ticks.append(("KRON", 1.0, 1.0, 1.0, FIRST + 5 * DAY_MS, 9))  # after the run date
    held = [(1, "KRON", 2.0, 4), (1, "USDT", 100.0, 4), (1, "VELA", 50.0, 3), (2, "VELA", 2.0, 0), (2, "GHOSTX", 1.0, 0), (3, "GHOSTX", 1.0, 2), (4, "KRON", 1.0, 5), (5, "ZERO", 3.0, 1)]
    positions = spark.createDataFrame([(u, s, p, dt.date(2024, 3, 1 + d)) for u, s, p, d in held], "user_id long, symbol string, position float, last_updated date")
    table = spark.createDataFrame(ticks, "symbol string, price float, qty float, base_qty float, time long, trade_id long")
    found = {r["user_id"]: tuple(r)[1:] for r in risk.value_at_risk(positions, table, "2024-03-05", days=4, one_in=2).collect()}
    # KRON moves by -1/2, 0, 1 and -1/5, VELA by 1/4 on the last day.
    assert found == {1: pytest.approx((116.0, -8.0, -3.2)), 2: (10.0, 0.0, 0.0), 3: (None, None, None), 5: (3.0, 0.0, 0.0)}
    assert risk.value_at_risk(positions.limit(0), table, "2024-03-05").count() == 0
    unpriced = risk.value_at_risk(positions, table.limit(0), "2024-03-05").where("user_id = 1").first()
    assert tuple(unpriced) == (1, 100.0, 0.0, 0.0)
