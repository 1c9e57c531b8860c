"""Reports over the raw game-event lines of a data folder, each returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake import session
from emberlake.operators import attribution, quality
from emberlake.operators import events as ops
from emberlake.sources import files
from emberlake import schemas
from emberlake.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "game_event_lines")


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.player_activity(_lines(spark, data_dir))


def event_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_date_drift(_lines(spark, data_dir))


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_active_players(_lines(spark, data_dir))


def approx_daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_daily_active_players(_lines(spark, data_dir))


def purchase_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_revenue_daily(_lines(spark, data_dir))


def attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attribute_key_profile(_lines(spark, data_dir))


def attribute_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and mean of the numeric event attributes per event type and key."""
    return ops.attribute_number_summary(_lines(spark, data_dir))


def unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and re-sent events reduced to one row per event id."""
    return ops.unique_events(_lines(spark, data_dir))


def creative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of each creative, and the purchases and revenue that followed them."""
    return attribution.creative_revenue(_lines(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players first seen on a date are active again on each later day."""
    return ops.player_retention(_lines(spark, data_dir))


def player_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.player_activity_by_country(_lines(spark, data_dir), read_table(spark, data_dir, "players"))


def typed_event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.typed_event_attributes(_lines(spark, data_dir))


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_date_parts(_lines(spark, data_dir))


def event_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_line_quarantine(_lines(spark, data_dir))


def event_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines parsed under the declared flat event schema."""
    return files.json_lines(_lines(spark, data_dir), schemas.RAW_EVENT)


def event_json_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines parsed under a schema inferred from the lines themselves."""
    return files.infer_json_lines(_lines(spark, data_dir))


def landed_path_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landed_path_check(_lines(spark, data_dir))


def player_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return quality.table_check(read_table(spark, data_dir, "players"))
