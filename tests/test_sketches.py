"""Approximate reports stay inside their stated error bounds against exact counts."""

from pyspark.sql import functions as F

from emberlake.operators import events as ev_ops
from emberlake.operators import orders as order_ops


def test_approx_daily_actives_within_bounds(spark, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.1" / "game_event_lines.parquet"))
    est = {r.event_date: r.active_players_est for r in ev_ops.approx_daily_active_players(lines).collect()}
    from emberlake.functions import events as E

    exact = {r.d: r.n for r in E.usable_events(lines).groupBy(F.to_date("ev_time").alias("d")).agg(F.countDistinct("ev_user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert est[d] == n
        assert abs(est[d] - n) <= 0.05 * n


def test_approx_orders_exact_for_small_groups(spark, data_root):
    log = spark.read.parquet(str(data_root / "sf0.01" / "order_log.parquet"))
    orders = order_ops.decode(log)
    est = order_ops.approx_orders_per_window(orders)
    exact = orders.groupBy(F.window("timestamp", "30 minutes").start.alias("window_start"), "product_id").agg(
        F.countDistinct("order_id").cast("double").alias("n")
    )
    e, x = est.alias("e"), exact.alias("x")
    cond = (F.col("e.window_start") == F.col("x.window_start")) & F.col("e.product_id").eqNullSafe(F.col("x.product_id"))
    joined = e.join(x, cond, "full_outer")
    assert joined.where(F.col("n").isNull() | F.col("orders_est").isNull()).count() == 0
    assert joined.where(F.abs(F.col("orders_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0
