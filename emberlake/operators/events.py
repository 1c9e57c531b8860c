"""Operators over raw game-event lines (``src_path``, ``line_no``, ``line``).

Each function takes the raw lines and returns a DataFrame; nothing is collected.
Aggregates are plain ``groupBy``s, so Spark combines map-side before the
shuffle; a hot player (one account can hold a tenth of all lines) is thereby
reduced to one partial row per task before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake import schemas
from emberlake.functions import events as E

GOLD_COLUMNS = [f.name for f in schemas.GOLD_EVENT.fields]
# The gold attribute list type.
ATTRIBUTES_DDL = "array<struct<key:string,int_value:int,float_value:float,string_value:string,bool_value:boolean>>"
# Nominal size of the theta sketches behind the approximate distinct counts:
# exact below 16,384 distinct values, about 0.8% relative standard error above.
THETA_LG_NOMINAL = 14


def player_activity(lines: DataFrame) -> DataFrame:
    """Per player: number of usable event lines and the latest event time."""
    ev = E.usable_events(lines)
    return ev.groupBy(F.col("ev_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("event_count"), F.max("ev_time").alias("last_event")
    )


def event_date_drift(lines: DataFrame) -> DataFrame:
    """Usable lines counted by landing-folder date against the event's own date."""
    ev = E.usable_events(lines).select(
        E.landing_date(F.col("src_path")).alias("landing_date"),
        F.to_date("ev_time").alias("event_date"),
    )
    return (
        ev.groupBy("landing_date", "event_date")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "landing_date",
            "event_date",
            F.datediff("landing_date", "event_date").cast("int").alias("days_late"),
            "lines",
        )
    )


def daily_active_players(lines: DataFrame) -> DataFrame:
    """Distinct players and event count per event date and event type (exact)."""
    ev = E.usable_events(lines)
    return ev.groupBy(
        F.to_date("ev_time").alias("event_date"), F.col("ev_event_type").alias("event_type")
    ).agg(
        F.countDistinct("ev_user_id").alias("active_players"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_daily_active_players(lines: DataFrame, lg_nominal: int = THETA_LG_NOMINAL) -> DataFrame:
    """Estimated distinct players per event date.

    A theta sketch per date: its partial sketches merge map-side, so the
    shuffle carries one bounded sketch per task and date instead of every
    (date, player) pair.  Below ``2**lg_nominal`` distinct players the
    sketch holds every hash and the estimate is exact; above, the relative
    standard error is about ``1/sqrt(2**lg_nominal)``.  Duplicated lines hash
    alike, so they never inflate it, and the merged sketch does not depend
    on how the input was split.
    """
    ev = E.usable_events(lines)
    return ev.groupBy(F.to_date("ev_time").alias("event_date")).agg(
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(ev_user_id, {int(lg_nominal)}))")
        .cast("double")
        .alias("active_players_est")
    )


def purchase_revenue_daily(lines: DataFrame) -> DataFrame:
    """Purchases, paying players and summed numeric revenue per event date."""
    ev = E.usable_events(lines).where(F.col("ev_event_type") == "purchase")
    revenue_type = F.expr("schema_of_variant(_v:event_attribute.revenue)")
    numeric = revenue_type.startswith("DECIMAL") | revenue_type.isin("BIGINT", "DOUBLE", "FLOAT")
    revenue = F.when(numeric, F.expr("variant_get(_v:event_attribute.revenue, '$', 'double')"))
    return ev.groupBy(F.to_date("ev_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("ev_user_id").alias("paying_players"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"),
    )


def attribute_key_profile(lines: DataFrame) -> DataFrame:
    """How often each attribute key occurs per event type with each JSON value type."""
    ev = E.with_attribute_columns(E.usable_events(lines))
    entries = ev.select(
        F.col("ev_event_type").alias("event_type"), F.explode(E.attribute_entries()).alias("e")
    )
    return entries.groupBy("event_type", F.col("e.attr_key").alias("attr_key"), F.col("e.value_type").alias("value_type")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def attribute_number_summary(lines: DataFrame) -> DataFrame:
    """Count, integer count, range and mean of each attribute key's numbers per event type.

    Numbers are read in 64 bits, so those too large for the gold table count
    too, and an object's other values don't keep its numbers out.
    """
    ev = E.with_attribute_columns(E.usable_events(lines))
    slots = ev.select(F.col("ev_event_type").alias("event_type"), F.explode(E.number_slots()).alias("s"))
    value = F.coalesce(F.col("s.int_value").cast("double"), "s.float_value")
    return slots.groupBy("event_type", F.col("s.key").alias("attr_key")).agg(
        F.count(F.lit(1)).alias("numbers"),
        F.count("s.int_value").alias("integers"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("avg_value"),
    )


def unique_events(lines: DataFrame) -> DataFrame:
    """One row per event id: the delivery with the least (src_path, line_no), with
    the number of deliveries and of their distinct texts.

    Texts are told apart by their digest, so lines themselves are never shuffled.
    """
    kept = F.struct("src_path", "line_no", F.col("ev_event_type").alias("event_type"), F.col("ev_time").alias("timestamp"), F.col("ev_user_id").alias("user_id"))
    texts = E.usable_events(lines).groupBy(F.col("ev_event_id").alias("event_id"), F.unhex(F.sha2("line", 256)).alias("text")).agg(
        F.min(kept).alias("kept"), F.count(F.lit(1)).alias("n")
    )
    ids = texts.groupBy("event_id").agg(F.min("kept").alias("kept"), F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("versions"))
    return ids.select(
        "event_id", "kept.event_type", "kept.timestamp", "kept.user_id", "kept.src_path", "kept.line_no", "deliveries", "versions"
    )


def player_retention(lines: DataFrame) -> DataFrame:
    """Players first seen on each date, and how many of them are active on each later day.

    Events are reduced to one row per player and date before the window, which
    therefore holds no more rows of a player than there are dates.
    """
    active = E.usable_events(lines).select(F.col("ev_user_id").alias("user_id"), F.to_date("ev_time").alias("date")).distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    days = active.select(first.alias("first_date"), "date").groupBy("first_date", F.datediff("date", "first_date").alias("day_number"))
    group = Window.partitionBy("first_date")
    return days.agg(F.count(F.lit(1)).alias("players")).select(
        "first_date", "day_number", "players", F.max(F.when(F.col("day_number") == 0, F.col("players"))).over(group).alias("new_players")
    )


def normalized_country(country):
    """Country trimmed and lower-cased; null when missing or empty."""
    c = F.lower(F.trim(country))
    return F.when(c != "", c)


def player_activity_by_country(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct active players and usable events per normalized player country.

    Events are first reduced to one row per player (a map-side combined
    aggregate), so the join carries at most one row per player instead of
    every event, and a hot player cannot skew it.
    """
    per_player = E.usable_events(lines).groupBy(F.col("ev_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events")
    )
    people = players.select("user_id", normalized_country(F.col("country")).alias("country"))
    joined = per_player.join(people, "user_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"), F.sum("events").cast("bigint").alias("events")
    )


def with_gold_columns(lines: DataFrame, int_type: str = "int", float_type: str = "float") -> DataFrame:
    """Every raw line, parsed and typed once: its file and line number, the event in the gold
    layout with numbers in slots of the given types, and for a bad line its text and ``reason``."""
    ev = E.with_attribute_columns(E.with_event_columns(lines))
    ev = E.with_columns_once(ev, gold_attributes=E.typed_attributes(int_type=int_type, float_type=float_type))
    return E.with_columns_once(ev, reason=E.quarantine_reason()).select(
        "src_path",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        F.col("ev_event_id").alias("event_id"),
        F.col("ev_event_type").alias("event_type"),
        F.col("ev_time").alias("timestamp"),
        F.col("ev_user_id").alias("user_id"),
        *E.date_parts(F.col("ev_time")),
        E.text_field("location").alias("location"),
        E.text_field("device").alias("device"),
        E.text_field("ip_address").alias("ip_address"),
        F.col("gold_attributes").alias("event_attribute"),
    )


def gold_rows(parsed: DataFrame, extra: tuple | list = ()) -> DataFrame:
    """Good lines of ``with_gold_columns`` in the gold event layout, plus ``src_path`` or ``line_no`` if asked for."""
    return parsed.where(F.col("reason").isNull()).select(*GOLD_COLUMNS, *extra)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Bad lines of ``with_gold_columns`` with the first reason they fail."""
    return parsed.where(F.col("reason").isNotNull()).select("src_path", "line_no", "line", "reason")


def gold_events(lines: DataFrame) -> DataFrame:
    """Typed gold events for the good raw lines (unwritten)."""
    return gold_rows(with_gold_columns(lines))


def event_line_quarantine(lines: DataFrame) -> DataFrame:
    """The raw lines the gold load rejects, with the first failing test."""
    return quarantined_rows(with_gold_columns(lines))


def typed_event_attributes(lines: DataFrame) -> DataFrame:
    """Each JSON-object line holding an ``event_attribute`` field, with the attribute typed."""
    ev = E.parse_lines(lines)
    ev = ev.where(F.expr("_v:event_attribute IS NOT NULL"))
    ev = E.with_attribute_columns(ev)
    return ev.select(
        "src_path",
        "line_no",
        E.string_field("event_id").alias("event_id"),
        E.typed_attributes().alias("attributes"),
    )


def event_date_parts(lines: DataFrame) -> DataFrame:
    """Event time and its integer and zero-padded text date parts, from the event itself."""
    ev = E.parse_lines(lines).select("src_path", "line_no", "_v")
    ev = ev.select(
        "src_path",
        "line_no",
        E.string_field("event_id").alias("event_id"),
        E.event_time().alias("timestamp"),
        E.event_time_text().alias("ts_text"),
    ).where("event_id IS NOT NULL AND timestamp IS NOT NULL")
    return ev.select(
        "src_path",
        "line_no",
        "event_id",
        "timestamp",
        *E.date_parts(F.col("timestamp")),
        F.substring("ts_text", 1, 10).alias("date_str"),
        F.substring("ts_text", 1, 4).alias("year_str"),
        F.substring("ts_text", 6, 2).alias("month_str"),
        F.substring("ts_text", 9, 2).alias("day_str"),
    )


def landing_manifest(lines: DataFrame, prefix: str = E.BRONZE_PREFIX) -> DataFrame:
    """One row per raw file: its bronze-zone path and landing date, or ``rejected``."""
    files = lines.groupBy("src_path").agg(F.count(F.lit(1)).alias("lines"))
    landed = E.landed_path(F.col("src_path"), prefix)
    return files.select(
        "src_path",
        landed.alias("landed_path"),
        F.when(landed.isNotNull(), E.landing_date(F.col("src_path"))).alias("landing_date"),
        F.when(landed.isNotNull(), F.lit("landed")).otherwise(F.lit("rejected")).alias("status"),
        "lines",
    )
