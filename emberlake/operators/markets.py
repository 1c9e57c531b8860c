"""Price bars and portfolio valuation from exchange ticks and end-of-day positions.

Ticks carry ``time`` in epoch milliseconds (UTC).  Day and window boundaries
are computed from the epoch value itself, so results do not depend on the
session or host time zone.  Per-symbol and per-window aggregates are plain
``groupBy``s: a hot symbol (one can hold a third of all ticks) is reduced
map-side to one partial row per task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The quote currency: a position in it is worth its face value.
QUOTE = "USDT"
MS_PER_DAY = 86_400_000


def tick_instant(time: str = "time") -> Column:
    """Epoch milliseconds as a UTC instant, kept to the millisecond."""
    return F.timestamp_millis(F.col(time))


def tick_day(time: str = "time") -> Column:
    """UTC calendar day of an epoch-millisecond time."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(time) / MS_PER_DAY).cast("int"))


def day_bounds_ms(day: str) -> tuple[Column, Column]:
    """Epoch-millisecond bounds ``[start, end)`` of a UTC day, as literals the scan can push down."""
    start = F.unix_date(F.lit(day).cast("date")).cast("bigint") * MS_PER_DAY
    return start, start + MS_PER_DAY


def _order_key(ticks: DataFrame) -> Column:
    """One value that orders ticks by time, then trade id; by time, then price where a feed has no ids.

    Time and id share one decimal, which a hash aggregate can hold in its
    buffer; with a struct, Spark would sort all ticks before combining them.
    Missing times and ids come first.
    """
    if "trade_id" not in ticks.columns:
        return F.struct("time", "price")
    time = F.coalesce("time", F.lit(-(10**17))).cast("decimal(18,0)")
    return time * F.lit(Decimal(2**64)) + F.coalesce("trade_id", F.lit(-(2**63))).cast("decimal(19,0)")


def ohlcv(ticks: DataFrame, window: str = "1 hour") -> DataFrame:
    """OHLCV bars per symbol and half-open, epoch-aligned window.

    open and close are the prices of the first and last tick by time, then the
    exchange's trade id, so the result does not depend on row order or
    partitioning; volume sums ``qty``.  Windows without ticks
    give no row.
    """
    key = _order_key(ticks)
    bars = ticks.groupBy(F.window(tick_instant(), window).alias("w"), "symbol").agg(
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum(F.col("qty").cast("double")).alias("volume"),
    )
    return bars.select(F.col("w.start").alias("time"), "symbol", "open", "high", "low", "close", "volume")


def latest_close(ticks: DataFrame, window: str = "1 hour") -> DataFrame:
    """Each symbol's last close: the price of its latest tick and the start of that tick's bar.

    Equals the close of the symbol's latest bar of ``ohlcv``, computed as one
    partial aggregate per symbol instead of building every bar and ranking.
    """
    key = _order_key(ticks)
    last = ticks.groupBy("symbol").agg(F.max("time").alias("last_time"), F.max_by("price", key).alias("close"))
    return last.select(
        "symbol",
        F.window(tick_instant("last_time"), window).start.alias("time"),
        "close",
    )


def day_closes(ticks: DataFrame) -> DataFrame:
    """Each symbol's close for each UTC day it traded: the price of its latest tick that day."""
    key = _order_key(ticks)
    return ticks.groupBy(tick_day().alias("date"), "symbol").agg(F.max_by("price", key).alias("close"))


def valued_positions(positions: DataFrame, closes: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Positions left-joined to the same day's close and valued.

    ``usdt_value`` is the position itself for the quote currency, else
    position times close (null when the symbol has no close that day).  The
    closes are one row per (day, symbol), so the join side is small; Spark's
    adaptive planner broadcasts it when its measured size allows and falls
    back to a shuffle join otherwise.
    """
    joined = positions.join(
        closes.withColumnRenamed("date", "last_updated"), ["last_updated", "symbol"], "left"
    )
    value = F.when(F.col("symbol") == quote, F.col("position").cast("double")).otherwise(
        F.col("position").cast("double") * F.col("close").cast("double")
    )
    return joined.select("user_id", "symbol", "position", "last_updated", "close", value.alias("usdt_value"))


def portfolio_totals(valued: DataFrame) -> DataFrame:
    """Sum of position values per date and user; unpriced positions drop out, all-unpriced users total null."""
    return valued.groupBy(F.col("last_updated").alias("date"), "user_id").agg(F.sum("usdt_value").alias("total_value"))


def ticks_between(ticks: DataFrame, start: str, end: str) -> DataFrame:
    """Ticks of UTC days ``start``..``end`` inclusive (a range on ``time`` pushed into the scan)."""
    lo, _ = day_bounds_ms(start)
    _, hi = day_bounds_ms(end)
    return ticks.where((F.col("time") >= lo) & (F.col("time") < hi))


def positions_between(positions: DataFrame, start: str, end: str) -> DataFrame:
    d = F.col("last_updated")
    return positions.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date")))


def position_values(positions: DataFrame, ticks: DataFrame, run_date: str) -> DataFrame:
    """Positions of ``run_date`` valued at that day's closes."""
    day_ticks = ticks_between(ticks, run_date, run_date)
    day_pos = positions_between(positions, run_date, run_date)
    return valued_positions(day_pos, day_closes(day_ticks))


def daily_portfolio(positions: DataFrame, ticks: DataFrame, run_date: str) -> DataFrame:
    """Total value per user holding positions on ``run_date``."""
    totals = portfolio_totals(position_values(positions, ticks, run_date))
    return totals.select("user_id", "total_value")


def portfolio_backfill(positions: DataFrame, ticks: DataFrame, start: str, end: str) -> DataFrame:
    """The daily valuation for every date of ``start``..``end`` as one plan.

    The date is part of every key (closes per (date, symbol), the join on
    (date, symbol), totals per (date, user)), so each date is priced only by
    its own ticks and nothing carries across dates; dates without positions
    simply have no rows.
    """
    closes = day_closes(ticks_between(ticks, start, end))
    return portfolio_totals(valued_positions(positions_between(positions, start, end), closes)).select(
        "date", "user_id", "total_value"
    )


def _carried(dated: DataFrame, keys: list[str], start: str, end: str, known: str) -> DataFrame:
    """Rows of ``dated`` (one per ``keys`` and ``known`` date) repeated as ``date`` for each
    date of the range on which they are the latest of their keys."""
    following = F.lead(known).over(Window.partitionBy(*keys).orderBy(known))
    first = F.greatest(F.col(known), F.lit(start).cast("date"))
    last = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(end).cast("date")), F.lit(end).cast("date"))
    held = dated.withColumn("_next", following).where(first <= last)
    return held.withColumn("date", F.explode(F.sequence(first, last))).drop("_next")


def portfolio_as_of(positions: DataFrame, ticks: DataFrame, start: str, end: str, quote: str = QUOTE) -> DataFrame:
    """Each user's portfolio value on every date from their first position on, by the
    last known holdings and prices.

    A user's holdings are the rows of their latest ``last_updated`` up to the
    date, a price is that of the symbol's latest tick up to the end of the
    date.  Windows run over one row per (user, date) and (symbol, date).
    """
    held = positions.where(F.col("last_updated") <= F.lit(end).cast("date")).groupBy("user_id", "last_updated", "symbol").agg(
        F.sum(F.col("position").cast("double")).alias("position")
    )
    updates = held.select("user_id", F.col("last_updated").alias("positions_date")).distinct()
    dates = _carried(updates, ["user_id"], start, end, "positions_date")
    _, after = day_bounds_ms(end)
    closes = day_closes(ticks.where(F.col("time") < after)).withColumnRenamed("date", "tick_date")
    prices = _carried(closes, ["symbol"], start, end, "tick_date").select("date", "symbol", F.col("close").cast("double").alias("close"))
    worth = F.when(F.col("symbol") == quote, F.col("position")).otherwise(F.col("position") * F.col("close"))
    return (
        dates.join(held.withColumnRenamed("last_updated", "positions_date"), ["user_id", "positions_date"])
        .join(prices, ["date", "symbol"], "left")
        .groupBy("date", "user_id", "positions_date")
        .agg(F.sum(worth).alias("total_value"))
    )


def portfolio_change(totals: DataFrame) -> DataFrame:
    """Each user's total next to the previous valued date's total and the change.

    The window is partitioned by user and holds one row per valued date, so
    its partitions are bounded by the number of dates.
    """
    w = Window.partitionBy("user_id").orderBy("date")
    out = totals.select(
        "user_id",
        "date",
        "total_value",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("total_value").over(w).alias("prev_total"),
    )
    return out.withColumn("change", F.col("total_value") - F.col("prev_total"))


def unpriced_positions(positions: DataFrame, ticks: DataFrame, quote: str = QUOTE) -> DataFrame:
    """Per date and symbol, the positions that cannot be priced because the symbol had no tick that day."""
    traded = ticks.select(tick_day().alias("last_updated"), "symbol").distinct()
    missing = positions.where(F.col("symbol") != quote).join(traded, ["last_updated", "symbol"], "left_anti")
    return missing.groupBy("last_updated", "symbol").agg(
        F.count(F.lit(1)).alias("position_rows"), F.countDistinct("user_id").alias("users")
    )


def date_readiness(positions: DataFrame, ticks: DataFrame, start: str, end: str) -> DataFrame:
    """For each calendar date of the range: position rows, tick rows and whether the daily job can run."""
    calendar = (
        positions.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    )
    pos = positions_between(positions, start, end).groupBy(F.col("last_updated").alias("date")).agg(
        F.count(F.lit(1)).alias("position_rows")
    )
    tk = ticks_between(ticks, start, end).groupBy(tick_day().alias("date")).agg(F.count(F.lit(1)).alias("tick_rows"))
    out = calendar.join(pos, "date", "left").join(tk, "date", "left")
    return out.select(
        "date",
        F.coalesce("position_rows", F.lit(0)).alias("position_rows"),
        F.coalesce("tick_rows", F.lit(0)).alias("tick_rows"),
        (F.coalesce("position_rows", F.lit(0)) > 0).alias("ready"),
    )


def price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily median and 95th percentile price per symbol with bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile summary per group
    (partial aggregation, bounded memory); its rank error is at most
    ``trades / accuracy``, well inside 1% at the default.
    """
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    out = ticks.groupBy("symbol", tick_day().alias("day")).agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
    return out.select("symbol", "day", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
