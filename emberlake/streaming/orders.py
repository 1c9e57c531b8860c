"""Structured Streaming jobs over the order log.

Sources: a Kafka topic (``kafka_options``) or a folder of stored log records
in the Kafka record schema (Parquet), read as a file stream.  Each job
decodes payloads, applies the same windowed or stateful transform as the batch
operators, and writes to a checkpointed sink:

* append mode goes to Spark's file sink, whose metadata log makes every
  micro-batch land exactly once across restarts;
* update mode goes through ``foreachBatch`` into a changelog table, one
  folder per batch id overwritten on replay (so a retried batch is
  idempotent); the current result is the latest version of each key.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberlake import schemas
from emberlake.operators import orders as ops
from emberlake.sources.files import dataset_exists

WATERMARK_TUMBLING = "15 minutes"
WATERMARK_SLIDING = "1 second"
WATERMARK_SESSION = "30 seconds"
WATERMARK_SINK = "30 seconds"
SESSION_GAP_MINUTES = 10
SESSION_TIMEOUT = "1 hour"
# What one micro-batch takes at most, so that a backlog is worked off in steps of bounded size.
FILES_PER_BATCH = 64
OFFSETS_PER_BATCH = 20_000_000
RECORDS_PER_STEP = 20_000_000


# --- sources --------------------------------------------------------------------


def read_log_stream(
    spark: SparkSession,
    folder: str | None = None,
    name_glob: str = "*.parquet",
    kafka_options: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """The order log as an unbounded DataFrame in the Kafka record schema.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` or
    ``assign``, ``startingOffsets`` ...) the Kafka source is used; otherwise
    stored records under ``folder`` are streamed as files, at most
    ``max_files_per_trigger`` in one micro-batch (None: all there are).
    """
    if kafka_options:
        reader = spark.readStream.format("kafka").option("maxOffsetsPerTrigger", OFFSETS_PER_BATCH)
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(schemas.LOG_RECORD).option("pathGlobFilter", name_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_lines_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet", column: str = "line") -> DataFrame:
    """A stream of text lines from stored line records (Parquet with a ``column`` of text)."""
    return (
        spark.readStream.schema(schemas.FEED_LINE)
        .option("pathGlobFilter", name_glob)
        .parquet(folder)
        .select(F.col(column).alias("value"))
    )


def decoded(log: DataFrame) -> DataFrame:
    return ops.decode(log)


# --- sinks -------------------------------------------------------------------------


def write_changelog(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    keys: list[str] | None = None, fold_every: int = 50):
    """Start an update-mode query whose changed rows are appended per batch to ``path``.

    Each micro-batch writes ``path/batch=<id>`` with overwrite, so a batch
    replayed after a failure replaces its own output instead of adding to it.
    With ``keys``, every ``fold_every`` batches the log is folded into a snapshot.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if keys and (batch_id + 1) % fold_every == 0:
            fold_changelog(batch.sparkSession, path, keys, batch_id)

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def fold_changelog(spark: SparkSession, path: str, keys: list[str], batch_id: int) -> None:
    """Store the last version of each key up to ``batch_id``, so that readers need no batch up to it any more.

    The mark that readers look for is written last.
    """
    latest_versions(spark, path, keys).write.mode("overwrite").parquet(f"{path}/_snapshots/upto={batch_id}")
    spark.range(1).select(F.lit(batch_id).alias("upto")).write.mode("append").parquet(f"{path}/_folded")


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last version of each key in a changelog written by ``write_changelog``.

    Reads the latest snapshot and the batches after it only.
    """
    log = spark.read.parquet(path)
    if dataset_exists(spark, f"{path}/_folded"):
        upto = spark.read.parquet(f"{path}/_folded").agg(F.max("upto")).first()[0]
        snapshot = spark.read.parquet(f"{path}/_snapshots/upto={upto}").withColumn("batch", F.lit(upto))
        log = log.where(F.col("batch") > upto).unionByName(snapshot)
    cols = [c for c in log.columns if c != "batch"]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col("batch")).alias("v"))
    return last.select(*keys, "v.*").select(*cols)


def write_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                trigger: dict | None = None, fmt: str = "parquet"):
    """Start an append-mode query into a file table (Parquet by default; Delta where installed)."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def finish(query) -> None:
    """Let a started query process all available input, then stop it; re-raise its failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def work_off(
    spark: SparkSession, rows: DataFrame, by: str, folder: str, start: Callable[[str], StreamingQuery],
    records: int | None = None, least_steps: int = 1,
) -> None:
    """Stream stored rows in the order of column ``by``, in micro-batches of about ``records`` rows.

    A watermark drops what lies behind earlier batches, so stored rows that
    arrive in any other order, such as that of their files, lose some of them.
    Here every micro-batch lies wholly after the one before, and rows with equal ``by`` share one.

    The rows are dealt to ranges once (``folder/steps``).  Then each range is
    put into ``folder/feed`` and ``start(feed)`` runs a query over what is new there; it has
    to keep one checkpoint, take all new files at once, and stop when it has.
    """
    n = max(least_steps, -(-rows.count() // (records or RECORDS_PER_STEP)))
    tasks = n * max(1, min(64, (records or RECORDS_PER_STEP) // 500_000))
    dealt = rows.repartitionByRange(tasks, by).withColumn("step", F.floor(F.spark_partition_id() * n / tasks).cast("int"))
    dealt.write.partitionBy("step").parquet(f"{folder}/steps")
    steps = spark.read.schema(dealt.schema).parquet(f"{folder}/steps")
    for step in range(n):
        steps.where(F.col("step") == step).drop("step").write.mode("append").parquet(f"{folder}/feed")
        finish(start(f"{folder}/feed"))


# --- windowed aggregates -----------------------------------------------------------------


def tumbling_totals(log: DataFrame, size: str = "30 minutes", watermark: str = WATERMARK_TUMBLING) -> DataFrame:
    orders = decoded(log).withWatermark("timestamp", watermark)
    return ops.window_totals(orders, size)


def sliding_totals(log: DataFrame, size: str = "2 minutes", slide: str = "1 minute", watermark: str = WATERMARK_SLIDING) -> DataFrame:
    orders = decoded(log).withWatermark("timestamp", watermark)
    return ops.window_totals(orders, size, slide)


def closed_window_sums(log: DataFrame, size: str = "30 minutes", watermark: str = WATERMARK_SINK) -> DataFrame:
    orders = decoded(log).withWatermark("timestamp", watermark)
    return ops.window_sums(orders, size)


def user_sessions(log: DataFrame, gap: str = "10 minutes", watermark: str = WATERMARK_SESSION) -> DataFrame:
    orders = decoded(log).withWatermark("timestamp", watermark)
    return ops.session_windows(orders, gap)


def order_table(log: DataFrame) -> DataFrame:
    """Decoded records with their UTC event date, for the partitioned order table."""
    return decoded(log).withColumn("event_date", F.to_date("timestamp")).select(
        "partition", "offset", "timestamp", "event_date", "order_id", "user_id", "product_id", "quantity"
    )


# --- stateful session labels --------------------------------------------------------------

LABEL_SCHEMA = "session_id string, user_id string, order_id string, quantity int, timestamp timestamp"
LABEL_STATE = "session_start_us long, last_us long"


def _expire(state: GroupState, last_us: int, timeout_us: int) -> None:
    """Let the state end ``timeout_us`` after its last record, or at once if the watermark is past that."""
    state.setTimeoutTimestamp(max((last_us + timeout_us) // 1000, state.getCurrentWatermarkMs() + 1))


def _label_group(gap_us: int, timeout_us: int):
    def label(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        user = key[0]
        pdf = pdf.sort_values("timestamp", kind="stable", ignore_index=True)
        us = pdf["timestamp"].to_numpy().astype("datetime64[us]").astype(np.int64)
        start_us, last_us = state.get if state.exists else (None, None)
        # The time each record is compared with: the latest time seen before it.
        seen = np.maximum.accumulate(np.concatenate([[last_us if last_us is not None else us[0]], us]))
        prev = seen[:-1]
        new = (us - prev) >= gap_us
        if last_us is None:
            new[0] = True
        first_us = np.where(new, us, np.int64(-1))
        if start_us is not None and not new[0]:
            first_us[0] = start_us
        first_us = np.maximum.accumulate(first_us)
        first = pd.to_datetime(first_us, unit="us")
        out = pd.DataFrame(
            {
                "session_id": user + "-" + pd.Series(first).dt.strftime("%Y%m%d%H%M%S"),
                "user_id": user,
                "order_id": pdf["order_id"],
                "quantity": pdf["quantity"],
                "timestamp": pdf["timestamp"],
            }
        )
        last_us = int(seen[-1])
        state.update((int(first_us[-1]), last_us))
        _expire(state, last_us, timeout_us)
        yield out

    return label


def session_labels(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, timeout: str = SESSION_TIMEOUT,
                   watermark: str = WATERMARK_SESSION) -> DataFrame:
    """Label each order with its user's session, keeping per-user state across micro-batches.

    A session starts at a user's first record and at every record
    ``gap_minutes`` or more after the previous one (equal times stay
    together); its id is ``user-yyyyMMddHHmmss`` of its first record in UTC.
    The state (session start, last time) expires once the watermark passes
    the last record by ``timeout``.  A late record joins the current session
    and never moves its end backwards.  Records without a user give no row.
    """
    orders = decoded(log).where(F.col("user_id").isNotNull()).withWatermark("timestamp", watermark)
    timeout_us = int(pd.Timedelta(timeout).total_seconds() * 1_000_000)
    return orders.select("user_id", "order_id", "quantity", "timestamp").groupBy("user_id").applyInPandasWithState(
        _label_group(gap_minutes * 60 * 1_000_000, timeout_us),
        LABEL_SCHEMA,
        LABEL_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


# Times are in microseconds.
TOTALS_SCHEMA = "session_id string, user_id string, total_quantity bigint, order_ids array<string>, times_us array<bigint>"
TOTALS_STATE = (
    "users array<struct<user_id string, session_start_us bigint, last_us bigint, total_quantity bigint, has_quantity boolean, "
    "order_ids array<string>, times_us array<bigint>>>"
)
# Handing a group to Python costs far more than the work on a user's few orders, so state is kept per group of users.
USER_GROUPS = 4096


def user_group() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)).cast("int").alias("user_group")


def session_id(user: str, start_us: int) -> str:
    return f"{user}-{datetime.fromtimestamp(start_us // 1_000_000, timezone.utc):%Y%m%d%H%M%S}"


def _user_totals(us, order_ids, quantity, known, gap_us: int, before: tuple | None) -> tuple[list[tuple], tuple]:
    """Totals of the sessions that one user's new orders (by time) touch, and what to keep of the user.

    ``before`` is what was kept last time: the current session's start, its last order's time, and its totals.
    """
    seen = np.maximum.accumulate(np.concatenate([[before[1] if before else us[0]], us]))
    new = (us - seen[:-1]) >= gap_us
    carried = before is not None and not new[0]
    new[0] = True
    begins = np.flatnonzero(new)
    sums, has = np.add.reduceat(quantity, begins).tolist(), np.logical_or.reduceat(known, begins).tolist()
    begins = begins.tolist()
    rows = []
    for k, (begin, end) in enumerate(zip(begins, [*begins[1:], len(us)])):
        start, total, has_total = int(us[begin]), sums[k], has[k]
        ids, times = {i for i in order_ids[begin:end] if isinstance(i, str)}, set(us[begin:end].tolist())
        if k == 0 and carried:
            start, total, has_total = before[0], total + before[2], has_total or before[3]
            ids.update(before[4])
            times.update(before[5])
        rows.append((start, total, has_total, sorted(ids), sorted(times)))
    start, *totals = rows[-1]
    return rows, (start, int(seen[-1]), *totals)


def _totals_group(gap_us: int, timeout_us: int):
    def totals(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        expired_us = state.getCurrentWatermarkMs() * 1000 - timeout_us
        kept = {user: rest for user, *rest in state.get[0] if rest[1] > expired_us} if state.exists else {}
        us = pdf["timestamp"].to_numpy().astype("datetime64[us]").astype(np.int64)
        codes, users = pd.factorize(pdf["user_id"])
        order = np.lexsort((us, codes))
        us, order_ids = us[order], pdf["order_id"].to_numpy()[order]
        known = pdf["quantity"].notna().to_numpy()[order]
        quantity = pdf["quantity"].fillna(0).to_numpy()[order].astype(np.int64)
        ends = np.cumsum(np.bincount(codes)).tolist()
        rows = []
        for user, begin, end in zip(users, [0, *ends], ends):
            part = slice(begin, end)
            sessions, kept[user] = _user_totals(us[part], order_ids[part], quantity[part], known[part], gap_us, kept.get(user))
            rows += [(session_id(user, start), user, total if has else None, ids, times) for start, total, has, ids, times in sessions]
        state.update(([(user, *rest) for user, rest in kept.items()],))
        _expire(state, max(rest[1] for rest in kept.values()), timeout_us)
        out = pd.DataFrame(rows, columns=["session_id", "user_id", "total_quantity", "order_ids", "times_us"])
        yield out.astype({"total_quantity": "Int64"})

    return totals


def session_totals(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, timeout: str = SESSION_TIMEOUT,
                   watermark: str = WATERMARK_SESSION) -> DataFrame:
    """Running totals per labelled session, kept in the session state of groups of users.

    The same session rule as ``session_labels``; the state also holds the
    current session's summed quantity and its distinct order ids and times,
    and every micro-batch emits the updated totals of the sessions it touched
    (update mode).  Keeping the totals in the labeller's own state avoids a
    second aggregate keyed by session id, whose state would never expire.
    """
    orders = decoded(log).where(F.col("user_id").isNotNull()).withWatermark("timestamp", watermark)
    timeout_us = int(pd.Timedelta(timeout).total_seconds() * 1_000_000)
    totals = orders.select(user_group(), "user_id", "order_id", "quantity", "timestamp").groupBy("user_group").applyInPandasWithState(
        _totals_group(gap_minutes * 60 * 1_000_000, timeout_us),
        TOTALS_SCHEMA,
        TOTALS_STATE,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return totals.select(
        "session_id", "user_id", "total_quantity", "order_ids", F.transform("times_us", F.timestamp_micros).alias("timestamps")
    )


def late_rows(batch: DataFrame, watermark_us: int | None) -> DataFrame:
    """Rows of one micro-batch at or behind the watermark in force when it arrived."""
    if watermark_us is None:
        return batch.limit(0)
    return batch.where(F.col("timestamp") <= F.timestamp_micros(F.lit(watermark_us)))


def wait_for_batches(query, batches: int, timeout_s: float = 300.0) -> None:
    """Block until ``query`` has completed at least ``batches`` micro-batches (or stopped).

    Raises ``TimeoutError`` if that takes longer than ``timeout_s``.
    """
    deadline = time.time() + timeout_s
    while query.isActive:
        if time.time() > deadline:
            raise TimeoutError(f"fewer than {batches} micro-batches after {timeout_s:g} s")
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) + 1 >= batches:
            return
        time.sleep(0.2)




# --- restarts and late rows -----------------------------------------------------------------


def restart_and_resume(spark: SparkSession, folder: str, out: str, name_glob: str = "*.parquet",
                       stop_after: int = 2) -> DataFrame:
    """Stop a checkpointed closed-window stream after ``stop_after`` micro-batches, restart it
    from the same checkpoint, and return the sink's final content.

    The file source reads one file per micro-batch.  The first run is stopped
    mid-way; the second resumes from the committed offsets and state, and the
    file sink's metadata log keeps every window exactly once.
    """
    checkpoint, sink = f"{out}/checkpoint", f"{out}/windows"
    first = closed_window_sums(read_log_stream(spark, folder, name_glob, max_files_per_trigger=1))
    q = write_files(first, sink, checkpoint, trigger={"processingTime": "0 seconds"})
    wait_for_batches(q, stop_after)
    q.stop()
    second = closed_window_sums(read_log_stream(spark, folder, name_glob, max_files_per_trigger=1))
    q = write_files(second, sink, checkpoint)
    finish(q)
    return spark.read.parquet(sink)


def late_order_report(spark: SparkSession, folder: str, out: str, name_glob: str = "*.parquet",
                      size: str = "30 minutes", watermark: str = WATERMARK_TUMBLING) -> DataFrame:
    """Run windowed order sums with a watermark and report the orders the stream dropped as late.

    Two queries read the same files one per micro-batch: the windowed
    aggregate (append mode; Spark itself drops late rows) and a stateless
    tagger that stores each batch's rows with its batch id.  A row is late
    when its window had already closed under the watermark in force for late
    rows in its batch.  That is the previous batch's eviction watermark: the
    latest time in all batches before that one, less the allowed delay, which
    the stored rows themselves tell for any number of batches.  Returns the dropped rows with that
    watermark; the closed windows are in ``out/windows``.
    """
    agg = closed_window_sums(read_log_stream(spark, folder, name_glob, max_files_per_trigger=1), size, watermark)
    finish(write_files(agg, f"{out}/windows", f"{out}/checkpoint-windows"))

    tagged_path = f"{out}/tagged"

    def tag(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{tagged_path}/batch={batch_id}")

    rows = decoded(read_log_stream(spark, folder, name_glob, max_files_per_trigger=1)).withWatermark("timestamp", watermark)
    q = rows.writeStream.option("checkpointLocation", f"{out}/checkpoint-tagged").foreachBatch(tag).trigger(availableNow=True).start()
    finish(q)
    tagged = spark.read.parquet(tagged_path).drop("batch")
    latest = tagged.groupBy("batch_id").agg(F.max("timestamp").alias("latest"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -2)
    late_marks = latest.select(
        "batch_id",
        (F.date_trunc("millisecond", F.max("latest").over(before)) - F.expr(f"INTERVAL {watermark}")).alias("late_watermark"),
    )
    window_end = F.window("timestamp", size).end
    dropped = tagged.join(late_marks, "batch_id").where(window_end <= F.col("late_watermark"))
    return dropped.select("partition", "offset", "order_id", "product_id", "quantity", "timestamp", "batch_id", "late_watermark")
