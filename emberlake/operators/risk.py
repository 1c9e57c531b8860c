"""Possible losses of a portfolio, from past price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.operators import markets as M

# Days whose price moves are replayed, and the share of them (one in so many) that may be worse than the value at risk.
DAYS = 30
ONE_IN = 20


def daily_moves(ticks: DataFrame, run_date: str, days: int = DAYS, quote: str = M.QUOTE) -> DataFrame:
    """``symbol, close, moves``: the last known price at the end of the run date, and its
    relative change on each of the ``days`` dates up to it, oldest first.

    Prices are carried over dates without ticks.  A date without an earlier price,
    or with one of zero, has a change of 0, as has the quote currency.
    """
    _, after = M.day_bounds_ms(run_date)
    closes = M.day_closes(ticks.where(F.col("time") < after)).select("symbol", F.struct("date", F.col("close").cast("double").alias("close")).alias("day"))
    history = closes.groupBy("symbol").agg(F.array_sort(F.collect_list("day")).alias("history"))  # one entry a date

    def price(date):
        return F.try_element_at(F.filter("history", lambda day: day["date"] <= date), F.lit(-1))["close"]

    last = F.lit(run_date).cast("date")
    dates = F.sequence(F.date_sub(last, days), last)
    prices = history.select("symbol", F.transform(dates, price).alias("prices"))

    def move(i):
        before, now = F.get("prices", i), F.get("prices", i + 1)
        return F.when((F.col("symbol") != quote) & (before != 0), now / before - 1).otherwise(0.0)

    return prices.select(
        "symbol", F.element_at("prices", -1).alias("close"), F.transform(F.sequence(F.lit(0), F.lit(days - 1)), move).alias("moves")
    )


def value_at_risk(
    positions: DataFrame, ticks: DataFrame, run_date: str, days: int = DAYS, one_in: int = ONE_IN, quote: str = M.QUOTE
) -> DataFrame:
    """Each trader's worst one-day change, and the change that one day in ``one_in`` reaches or exceeds.

    Holdings are those last known on ``run_date``, each valued at its last
    known price and moved as its symbol moved on each past date.  Holdings
    without a price are left out.  The dates are columns of one aggregate, so
    no holding is copied for them.
    """
    known = positions.where(F.col("last_updated") <= F.lit(run_date).cast("date"))
    latest = known.groupBy("user_id").agg(F.max("last_updated").alias("last_updated"))
    held = known.join(latest, ["user_id", "last_updated"]).join(daily_moves(ticks, run_date, days, quote), "symbol", "left")
    amount = F.col("position").cast("double")
    worth = F.when(F.col("symbol") == quote, amount).otherwise(amount * F.col("close"))
    changes = [F.sum(F.col("worth") * F.coalesce(F.get("moves", F.lit(i)), F.lit(0.0))).alias(f"day_{i}") for i in range(days)]
    totals = held.withColumn("worth", worth).groupBy("user_id").agg(F.sum("worth").alias("total_value"), *changes)
    worst_first = F.array_sort(F.array(*[f"day_{i}" for i in range(days)]))
    return totals.select(
        "user_id", "total_value", worst_first[0].alias("worst_change"), worst_first[-(-days // one_in) - 1].alias("value_at_risk")
    )
