"""Which creative a purchase is owed to: the last one its player clicked before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions import events as E

# How long after a click a purchase still counts for it.
CREDIT_DAYS = 7


def _attribute(field: str, types: str, as_type: str) -> Column:
    """A value of the event's attribute if it has one of the JSON types (a pattern), else null."""
    value = f"_v:event_attribute.{field}"
    return F.expr(f"CASE WHEN schema_of_variant({value}) RLIKE '^({types})' THEN variant_get({value}, '$', '{as_type}') END")


def clicks_and_purchases(lines: DataFrame) -> DataFrame:
    """``event_id, user_id, time, creative_id, revenue`` of every click and purchase, once each.

    Of the deliveries of an event, the one with the least (src_path, line_no)
    counts.  ``creative_id`` is set for clicks, ``revenue`` for purchases.
    """
    kind = F.col("ev_event_type")
    clicked = (kind == "view") & _attribute("is_click", "BOOLEAN", "boolean")
    revenue = F.coalesce(_attribute("revenue", "BIGINT|DECIMAL|DOUBLE|FLOAT", "double"), F.lit(0.0))
    delivery = F.struct(
        "src_path",
        "line_no",
        F.col("ev_user_id").alias("user_id"),
        F.col("ev_time").alias("time"),
        F.when(clicked, _attribute("creative_id", "BIGINT", "bigint")).alias("creative_id"),
        F.when(kind == "purchase", revenue).alias("revenue"),
    )
    kept = E.usable_events(lines).groupBy(F.col("ev_event_id").alias("event_id")).agg(F.min(delivery).alias("kept"))
    events = kept.select("event_id", "kept.user_id", "kept.time", "kept.creative_id", "kept.revenue")
    return events.where(F.col("creative_id").isNotNull() | F.col("revenue").isNotNull())


def creative_revenue(lines: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Clicks of each creative, and the purchases and revenue credited to it.

    A purchase goes to its player's latest click at or before it and at most
    ``days`` earlier; of clicks at one time, the greatest event id is the
    latest.  Purchases without such a click go to the null creative.

    A player's events are looked through hour by hour, and the last click of
    each hour is carried into the next ones, so the most active player is
    spread over as many groups as there are hours.
    """
    events = clicks_and_purchases(lines).withColumn("hour", F.date_trunc("hour", "time"))
    click = F.when(F.col("creative_id").isNotNull(), F.struct("time", "event_id", "creative_id"))
    last_of_hour = events.groupBy("user_id", "hour").agg(F.max(click).alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_hour.select("user_id", "hour", F.max("last").over(earlier).alias("carried"))
    # Up to and with the events of the same second, clicks included.
    so_far = Window.partitionBy("user_id", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("within", F.max(click).over(so_far)).join(carried, ["user_id", "hour"])
    last = F.coalesce("within", "carried")
    in_time = last["time"] + F.make_dt_interval(F.lit(days)) >= F.col("time")
    bought = F.col("revenue").isNotNull()
    owed = F.when(bought, F.when(in_time, last["creative_id"])).otherwise(F.col("creative_id"))
    return seen.groupBy(owed.alias("creative_id")).agg(
        F.count_if(~bought).alias("clicks"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ).where(F.col("creative_id").isNotNull() | (F.col("purchases") > 0))
