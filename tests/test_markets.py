"""Bars and portfolio values of a few ticks and positions, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberlake.operators import markets as M

T0 = 1709510400000  # 2024-03-04 00:00:00 UTC
# Made-up ticks: (symbol, price, quantity, time, trade id).
TICKS = [
    ("KRON", 5.0, 2.0, T0, 1), ("VELA", 300.0, 0.5, T0, 2),
    ("VELA", 310.0, 0.5, T0 + 900_000, 3), ("KRON", 4.0, 1.0, T0 + 900_000, 4),
    ("KRON", 8.0, 1.0, T0 + 1_800_000, 5), ("KRON", 6.0, 4.0, T0 + 3_599_999, 6),
    ("KRON", 7.0, 1.0, T0 + 3_599_999, 7), ("VELA", 290.0, 2.0, T0 + 3_599_999, 8),
    ("VELA", 250.0, 1.0, T0 + 3_600_000, 9),
]


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [(s, p, q, p * q, t, i) for s, p, q, t, i in TICKS]
    return spark.createDataFrame(rows, "symbol string, price float, qty float, base_qty float, time bigint, trade_id bigint")


def test_hourly_bars(ticks):
    bars = {(r.time, r.symbol): tuple(r)[2:] for r in M.ohlcv(ticks).collect()}
    first, second = dt.datetime(2024, 3, 4, 0), dt.datetime(2024, 3, 4, 1)
    assert bars == {
        (first, "KRON"): (5.0, 8.0, 4.0, 7.0, 9.0),  # of two ticks at one time, the later trade closes
        (first, "VELA"): (300.0, 310.0, 290.0, 290.0, 3.0),
        (second, "VELA"): (250.0, 250.0, 250.0, 250.0, 1.0),
    }


def test_bars_of_a_feed_without_trade_ids(ticks):
    closes = {r.symbol: r.close for r in M.latest_close(ticks.drop("trade_id")).collect()}
    assert closes == {"KRON": 7.0, "VELA": 250.0}


def test_ticks_are_combined_before_any_sort(ticks):
    for bars in (M.ohlcv(ticks), M.latest_close(ticks), M.day_closes(ticks)):
        plan = bars._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "Sort" not in plan


def test_bars_do_not_depend_on_row_order(ticks):
    a = sorted(map(tuple, M.ohlcv(ticks).collect()))
    b = sorted(map(tuple, M.ohlcv(ticks.repartition(5).orderBy(F.rand(7))).collect()))
    assert a == b


def test_portfolio_values(spark, ticks):
    day = dt.date(2024, 3, 4)
    held = [(1, "KRON", 1.5), (1, "VELA", 0.5), (1, "USDT", 20.0), (2, "KRON", 2.0), (2, "USDT", 100.0), (3, "GHOSTX", 5.0)]
    positions = spark.createDataFrame([(*h, day) for h in held], "user_id bigint, symbol string, position float, last_updated date")
    first_hour = ticks.where(F.col("time") < T0 + 3_600_000)
    for priced, first_user in ((first_hour, 10.5 + 145 + 20), (ticks, 10.5 + 125 + 20)):
        found = {r.user_id: r.total_value for r in M.daily_portfolio(positions, priced, "2024-03-04").collect()}
        assert found == {1: first_user, 2: 114.0, 3: None}


def test_latest_close_is_latest_bar_close(ticks):
    found = {r.symbol: (r.time, r.close) for r in M.latest_close(ticks).collect()}
    assert found == {"VELA": (dt.datetime(2024, 3, 4, 1), 250.0), "KRON": (dt.datetime(2024, 3, 4, 0), 7.0)}


def test_quantiles_single_tick(spark):
    df = spark.createDataFrame([("A", 5.0, 1.0, 5.0, T0, 1)], "symbol string, price float, qty float, base_qty float, time bigint, trade_id bigint")
    r = M.price_quantiles(df).collect()[0]
    assert (r.trades, r.p50, r.p95) == (1, 5.0, 5.0)
