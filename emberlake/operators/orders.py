"""Batch operators over the order log (message-log records) and producer input lines.

The same decode and window definitions serve the streaming jobs in
``emberlake.streaming``; here they run over a table of stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions import orders as O
from emberlake.functions.events import parse_lines
from emberlake.operators.sketches import approx_distinct

SESSION_GAP = "10 minutes"


def decode(log: DataFrame) -> DataFrame:
    """One row per record: partition, offset, the decoded order fields and the record timestamp."""
    columns = ("partition", "offset", "order_id", "user_id", "product_id", "quantity", "timestamp")
    return O.with_payload(log.select("partition", "offset", "value", "timestamp")).select(*columns)


def replay(log: DataFrame, partition: int, offset: int) -> DataFrame:
    """Records of one log partition from ``offset`` on (both predicates reach the scan)."""
    return log.where((F.col("partition") == partition) & (F.col("offset") >= offset))


def retried_records(log: DataFrame) -> DataFrame:
    """Records the producer appended more than once: same key, value and timestamp.

    One ``groupBy`` (null keys group together); the first copy is the least
    (partition, offset).
    """
    groups = log.where(F.col("value").isNotNull()).groupBy("key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    dup = groups.where(F.col("copies") >= 2)
    order_id = F.get_json_object(F.col("value").cast("string"), "$.order_id")
    is_text = F.expr("schema_of_variant(try_parse_json(cast(value AS string)):order_id) = 'STRING'")
    return dup.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        F.when(is_text, order_id).alias("order_id"),
    )


def window_totals(orders: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Per product and event-time window: summed quantity and the distinct order ids and times."""
    w = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    agg = orders.groupBy(w.alias("window"), "product_id").agg(
        F.sum("quantity").alias("sum_quantity"),
        F.sort_array(F.collect_set("order_id")).alias("order_ids"),
        F.sort_array(F.collect_set("timestamp")).alias("timestamps"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "product_id", "sum_quantity", "order_ids", "timestamps",
    )


def window_sums(orders: DataFrame, size: str = "30 minutes") -> DataFrame:
    agg = orders.groupBy(F.window("timestamp", size).alias("window"), "product_id").agg(F.sum("quantity").alias("sum_quantity"))
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "product_id", "sum_quantity"
    )


def session_windows(orders: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per user, sessions split by more than ``gap`` of inactivity (``session_window``)."""
    agg = orders.groupBy(F.session_window("timestamp", gap).alias("s"), "user_id").agg(
        F.sort_array(F.collect_set("order_id")).alias("order_ids"),
        F.sort_array(F.collect_set("timestamp")).alias("timestamps"),
    )
    return agg.select(
        "user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "order_ids", "timestamps"
    )


def approx_orders_per_window(orders: DataFrame, size: str = "30 minutes", lg_nominal: int = 14) -> DataFrame:
    """Estimated distinct order ids per product and window (theta sketches, exact for small groups)."""
    agg = orders.groupBy(F.window("timestamp", size).alias("window"), "product_id").agg(
        approx_distinct("order_id", lg_nominal).alias("orders_est")
    )
    return agg.select(F.col("window.start").alias("window_start"), "product_id", "orders_est")


def session_totals(labelled: DataFrame) -> DataFrame:
    """Totals per labelled session: quantity, distinct order ids and distinct times."""
    return labelled.groupBy("session_id", "user_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sort_array(F.collect_set("order_id")).alias("order_ids"),
        F.sort_array(F.collect_set("timestamp")).alias("timestamps"),
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Producer-input lines that are JSON objects, with order id and event time."""
    parsed = parse_lines(feed)
    parsed = parsed.where(F.expr("coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false)"))
    order_id = F.expr("CASE WHEN schema_of_variant(_v:order_id) = 'STRING' THEN variant_get(_v:order_id, '$', 'string') END")
    return parsed.select("src_file", "line_no", "line", "_v", order_id.alias("order_id"), O.event_time_from_variant().alias("event_time"))


def order_event_time(feed: DataFrame) -> DataFrame:
    return parse_feed(feed).select("src_file", "line_no", "order_id", "event_time")


def encode_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode feed lines as keyed log records stamped with the event time.

    Returns ``(records, rejected)``: records carry ``key`` (UTF-8 bytes of a
    string ``key`` field, else null), ``value`` (the line's own JSON text,
    every field kept) and ``timestamp`` (the event time); rejected lines carry
    the reason they were set aside.
    """
    parsed = parse_lines(feed)
    is_obj = F.expr("coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false)")
    ev = O.event_time_from_variant()
    key = F.expr("CASE WHEN schema_of_variant(_v:key) = 'STRING' THEN variant_get(_v:key, '$', 'string') END")
    reason = F.when(~is_obj, F.lit("not_json")).when(ev.isNull(), F.lit("no_event_time"))
    tagged = parsed.select("src_file", "line_no", "line", key.alias("_key"), ev.alias("_ts"), reason.alias("reason"))
    records = tagged.where(F.col("reason").isNull()).select(
        "src_file", "line_no",
        F.encode(F.col("_key"), "UTF-8").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
        F.col("_ts").alias("timestamp"),
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")
    return records, rejected


def label_sessions_batch(orders: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Session labels over a static table of orders (the batch form of the streaming labeller).

    A user's records in time order start a new session at the first record
    and at every record ``gap_minutes`` or more after the previous one;
    session_id is ``user-yyyyMMddHHmmss`` of the session's first record.
    """
    users = orders.where(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy("timestamp")
    prev = F.lag("timestamp").over(w)
    gap = F.col("timestamp").cast("double") - prev.cast("double")
    starts = users.withColumn("_start", F.when(prev.isNull() | (gap >= gap_minutes * 60), F.col("timestamp")))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    labelled = starts.withColumn("_first", F.max("_start").over(running))
    return labelled.select(
        F.concat_ws("-", "user_id", F.date_format("_first", "yyyyMMddHHmmss")).alias("session_id"),
        "user_id", "order_id", "quantity", "timestamp",
    )
