"""Order-stream jobs and reports over the order log and the producer feed of a data folder.

Streaming runs read the stored log (``order_log.parquet``) as a file stream,
checkpoint into a fresh folder below the shared folder, and return the sink's
content read back.  Batch reports read the same tables directly.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake import session
from emberlake.operators import orders as ops
from emberlake.operators import quality
from emberlake.sources import log as topic
from emberlake.streaming import orders as S
from emberlake.streaming import session_revisions as R
from emberlake.tables import read_table, stream_path

WINDOW_KEYS = ["window_start", "product_id"]
SESSION_KEYS = ["session_id", "user_id"]


def _prepare(spark: SparkSession, job: str) -> str:
    session.prepare(spark)
    return session.run_dir(spark, job)


# --- streaming runs -----------------------------------------------------------------------


def _stream_log(spark: SparkSession, data_dir: str, out: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run the query that ``start`` makes of a log stream over the whole order log, so that no record is late.

    A log that fits one micro-batch is read as it is; a larger one is worked off in the order of record time.
    """
    log = read_table(spark, data_dir, "order_log")

    def run(path: str) -> StreamingQuery:
        return start(S.read_log_stream(spark, path, max_files_per_trigger=None))

    if log.count() <= S.RECORDS_PER_STEP:
        S.finish(run(stream_path(data_dir, "order_log")))
    else:
        S.work_off(spark, log, "timestamp", f"{out}/backlog", run)


def tumbling_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "tumbling_order_totals")
    _stream_log(spark, data_dir, out, lambda log: S.write_changelog(S.tumbling_totals(log), f"{out}/changes", f"{out}/checkpoint", keys=WINDOW_KEYS))
    return S.latest_versions(spark, f"{out}/changes", WINDOW_KEYS)


def sliding_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "sliding_order_totals")
    _stream_log(spark, data_dir, out, lambda log: S.write_changelog(S.sliding_totals(log), f"{out}/changes", f"{out}/checkpoint", keys=WINDOW_KEYS))
    return S.latest_versions(spark, f"{out}/changes", WINDOW_KEYS)


def run_feed_totals(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Publish a producer's feed to the order topic and stream it back into half-hour totals per product.

    Rejected lines go to ``out/rejected`` with their reason, the records to
    ``out/topic``, and the stream's changelog to ``out/changes``.  The topic
    as published is one micro-batch, so no record of it is late.
    """
    records, rejected = ops.encode_records(feed)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    topic.write_topic(records.select("key", "value", "timestamp"), "shop_orders", f"{out}/topic")
    log = S.read_log_stream(spark, f"{out}/topic", max_files_per_trigger=None)
    S.finish(S.write_changelog(S.tumbling_totals(log), f"{out}/changes", f"{out}/checkpoint", keys=WINDOW_KEYS))
    return S.latest_versions(spark, f"{out}/changes", WINDOW_KEYS)


def feed_to_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's orders as half-hour totals per product, by way of the order topic."""
    out = _prepare(spark, "feed_to_product_totals")
    return run_feed_totals(spark, read_table(spark, data_dir, "order_feed"), out)


def order_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "order_session_windows")
    _stream_log(spark, data_dir, out, lambda log: S.write_files(S.user_sessions(log), f"{out}/sessions", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sessions")


def closed_window_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "closed_window_sink")
    _stream_log(spark, data_dir, out, lambda log: S.write_files(S.closed_window_sums(log), f"{out}/windows", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/windows")


def order_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "order_log_to_table")
    log = S.read_log_stream(spark, stream_path(data_dir, "order_log"))
    S.finish(S.write_files(S.order_table(log), f"{out}/orders", f"{out}/checkpoint", ["event_date"]))
    return spark.read.parquet(f"{out}/orders").select(
        "partition", "offset", "timestamp", "event_date", "order_id", "user_id", "product_id", "quantity"
    )


def order_session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "order_session_labels")
    _stream_log(spark, data_dir, out, lambda log: S.write_files(S.session_labels(log), f"{out}/labels", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/labels")


def session_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _prepare(spark, "session_order_totals")
    _stream_log(spark, data_dir, out, lambda log: S.write_changelog(S.session_totals(log), f"{out}/changes", f"{out}/checkpoint", keys=SESSION_KEYS))
    return S.latest_versions(spark, f"{out}/changes", SESSION_KEYS)


def run_session_revisions(spark: SparkSession, arrivals: DataFrame, out: str) -> DataFrame:
    """Stream orders fetch by fetch into session revisions, and return the last word on every session ever published.

    ``out/standing`` then holds the sessions that stand.
    """

    def start(feed: str) -> StreamingQuery:
        revisions = R.session_revisions(R.read_arrivals_stream(spark, feed))
        return S.write_changelog(revisions, f"{out}/changes", f"{out}/checkpoint", keys=SESSION_KEYS)

    with R.stored_in_rocksdb(spark):
        S.work_off(spark, arrivals, "fetch_no", f"{out}/arrivals", start)
    sessions = S.latest_versions(spark, f"{out}/changes", SESSION_KEYS)
    sessions.where(F.col("withdrawn_fetch").isNull()).drop("withdrawn_fetch", "current_id").write.mode("overwrite").parquet(f"{out}/standing")
    return sessions


def order_session_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order session ever published while orders arrived late, and what became of it."""
    out = _prepare(spark, "order_session_revisions")
    return run_session_revisions(spark, read_table(spark, data_dir, "order_arrivals"), out)


def line_stream_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass the feed's lines through a stream on a five-second processing-time trigger."""
    out = _prepare(spark, "line_stream_passthrough")
    lines = S.read_lines_stream(spark, stream_path(data_dir, "order_feed"))
    q = S.write_files(lines, f"{out}/lines", f"{out}/checkpoint", trigger={"processingTime": "5 seconds"})
    S.finish(q)
    return spark.read.parquet(f"{out}/lines")


# --- batch reports --------------------------------------------------------------------


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "order_log")


def order_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode(_log(spark, data_dir))


def partition_offset_replay(spark: SparkSession, data_dir: str, partition: int = 0, offset: int = 100) -> DataFrame:
    return ops.replay(_log(spark, data_dir), partition, offset)


def retried_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.retried_records(_log(spark, data_dir))


def approx_distinct_orders_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_orders_per_window(ops.decode(_log(spark, data_dir)))


def order_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return ops.order_event_time(read_table(spark, data_dir, "order_feed"))


def order_record_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed as keyed records, set rejected lines aside, and publish the records to a topic."""
    out = _prepare(spark, "order_record_encoding")
    records, rejected = ops.encode_records(read_table(spark, data_dir, "order_feed"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    topic.write_topic(records.select("key", "value", "timestamp"), "shop_orders", f"{out}/topic")
    return records


def order_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every record's key and value to a topic, then read the topic back."""
    out = _prepare(spark, "order_topic_sink")
    log = read_table(spark, data_dir, "order_log")
    topic.write_topic(log.select("key", "value"), "shop_orders", f"{out}/topic")
    return topic.read_topic(spark, f"{out}/topic").select("key", "value")


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    checks = [
        quality.key_check(read_table(spark, data_dir, "players"), "players", ["user_id"]),
        quality.key_check(read_table(spark, data_dir, "reviews"), "reviews", ["review_id"]),
        quality.key_check(read_table(spark, data_dir, "ticks"), "ticks", ["trade_id"]),
        quality.key_check(read_table(spark, data_dir, "order_log"), "order_log", ["topic", "partition", "offset"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out



def main(argv: list[str] | None = None) -> None:
    """spark-submit entry point: ``order_jobs --feed TABLE --output DIR`` publishes a feed and totals it."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--feed", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = session.prepare(SparkSession.builder.appName("feed_totals").getOrCreate())
    totals = run_feed_totals(spark, spark.read.parquet(args.feed), args.output)
    totals.write.mode("overwrite").parquet(f"{args.output}/totals")


if __name__ == "__main__":
    main()
