"""Declared schemas of the inputs and outputs, in Spark DDL."""

from __future__ import annotations

from pyspark.sql import types as T

# One typed slot per key of a raw event attribute; exactly one value slot is set.
ATTRIBUTE_SLOT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("int_value", T.IntegerType()),
        T.StructField("float_value", T.FloatType()),
        T.StructField("string_value", T.StringType()),
        T.StructField("bool_value", T.BooleanType()),
    ]
)
ATTRIBUTES = T.ArrayType(ATTRIBUTE_SLOT)

# Typed gold events, partitioned by the event's own year, month and day.
GOLD_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("event_attribute", ATTRIBUTES),
    ]
)
GOLD_PARTITIONS = ["year", "month", "day"]

# Raw event JSON under a flat declared schema; the attribute stays JSON text.
RAW_EVENT = (
    "event_id string, event_type string, timestamp string, user_id bigint, "
    "location string, device string, ip_address string, event_attribute string"
)

# Review shards as declared by the review jobs.
REVIEW = T.StructType(
    [
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.LongType()),
        T.StructField("verified_purchase", T.LongType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.StringType()),
    ]
)

# Exchange ticks as the bar job declares them (the exchange's trade id is optional).
TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("qty", T.FloatType()),
        T.StructField("base_qty", T.FloatType()),
        T.StructField("time", T.LongType()),
    ]
)

# End-of-day holdings.
POSITION = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("position", T.FloatType()),
        T.StructField("last_updated", T.DateType()),
    ]
)

# Message-log records in the schema of Spark's Kafka source.
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Order payload carried in a log record's value.
ORDER_PAYLOAD = "order_id string, user_id string, product_id string, quantity int"

# Producer-input order lines before they are published.
FEED_LINE = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Decoded orders with the fetch that brought each.
ORDER_ARRIVAL = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("fetch_no", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
