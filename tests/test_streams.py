"""Streaming jobs on small made-up logs, and the stream against its batch form."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from emberlake import schemas
from emberlake.operators import orders as ops
from emberlake.plans import order_jobs
from emberlake.streaming import orders as S
from tests.support import spark_rows

BASE = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _log(spark, orders):
    """Made-up log records: (user, order_id, quantity, seconds after BASE)."""
    rows = []
    for i, (user, oid, qty, secs) in enumerate(orders):
        payload = {"order_id": oid, "user_id": user, "product_id": "SKU-1", "quantity": qty}
        rows.append((user.encode(), json.dumps(payload).encode(), "shop_orders", 0, i, BASE + dt.timedelta(seconds=secs), 0))
    return spark.createDataFrame(rows, schemas.LOG_RECORD)


def _stream_folder(spark, df):
    folder = tempfile.mkdtemp(prefix="log-", dir=tempfile.gettempdir())
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/data")
    return f"{folder}/data"


def test_exact_gap_splits_labels_but_not_session_windows(spark):
    log = _log(spark, [("u1", "o1", 1, 0), ("u1", "o2", 2, 600), ("u1", "o3", 4, 1201), ("u1", "o4", 8, 100_000)])
    src = _stream_folder(spark, log)
    out = tempfile.mkdtemp(prefix="out-")
    S.finish(S.write_files(S.session_labels(S.read_log_stream(spark, src)), f"{out}/labels", f"{out}/ck1"))
    labels = {r.order_id: r.session_id for r in spark.read.parquet(f"{out}/labels").collect()}
    assert labels["o1"] == "u1-20240301000000"
    assert labels["o2"] == "u1-20240301001000"
    assert labels["o3"] == "u1-20240301002001"
    S.finish(S.write_files(S.user_sessions(S.read_log_stream(spark, src)), f"{out}/sessions", f"{out}/ck2"))
    sessions = sorted(tuple(r.order_ids) for r in spark.read.parquet(f"{out}/sessions").collect())
    assert ("o1", "o2") in sessions and ("o3",) in sessions


def test_session_totals_state(spark):
    log = _log(spark, [("u1", "o1", 1, 0), ("u1", "o1", 1, 0), ("u1", "o2", None, 60), ("u2", "o3", None, 0)])
    src = _stream_folder(spark, log)
    out = tempfile.mkdtemp(prefix="out-")
    S.finish(S.write_changelog(S.session_totals(S.read_log_stream(spark, src)), f"{out}/changes", f"{out}/ck"))
    got = {r.session_id: r for r in S.latest_versions(spark, f"{out}/changes", ["session_id", "user_id"]).collect()}
    assert got["u1-20240301000000"].total_quantity == 2
    assert got["u1-20240301000000"].order_ids == ["o1", "o2"]
    assert got["u2-20240301000000"].total_quantity is None


def test_session_totals_keep_users_of_a_group_apart(spark, tmp_path, monkeypatch):
    """Three made-up users share one state entry; only some of them order again in the second micro-batch."""
    monkeypatch.setattr(S, "USER_GROUPS", 1)
    for orders in ([("u1", "a", 1, 0), ("u2", "b", 2, 30), ("u3", "c", None, 60)], [("u3", "d", 4, 120), ("u1", "e", 8, 900)]):
        _log(spark, orders).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        log = S.read_log_stream(spark, str(tmp_path / "log"))
        query = S.write_changelog(S.session_totals(log), str(tmp_path / "changes"), str(tmp_path / "state"))
        S.finish(query)
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    found = S.latest_versions(spark, str(tmp_path / "changes"), ["session_id", "user_id"]).collect()
    assert {(r.session_id, r.total_quantity, *r.order_ids, len(r.timestamps)) for r in found} == {
        ("u1-20240301000000", 1, "a", 1), ("u1-20240301001500", 8, "e", 1), ("u2-20240301000030", 2, "b", 1), ("u3-20240301000100", 4, "c", "d", 2),
    }


def test_stream_labels_equal_batch_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    out = tempfile.mkdtemp(prefix="out-")
    q = S.write_files(S.session_labels(S.read_log_stream(spark, data_dir, "order_log.parquet")), f"{out}/labels", f"{out}/ck")
    S.finish(q)
    stream = spark.read.parquet(f"{out}/labels")
    batch = ops.label_sessions_batch(ops.decode(spark.read.parquet(f"{data_dir}/order_log.parquet")))
    key = ["session_id", "user_id", "order_id", "quantity", "timestamp"]
    assert stream.select(*key).exceptAll(batch.select(*key)).count() == 0
    assert batch.select(*key).exceptAll(stream.select(*key)).count() == 0


def test_a_folded_changelog_reads_no_old_batch(spark, tmp_path):
    changes = str(tmp_path / "changes")
    for i in range(5):
        orders = [("u1", f"o{i}", i, 60 * i), (f"u{i}", f"p{i}", 1, 90_000)]
        _log(spark, orders).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        log = S.read_log_stream(spark, str(tmp_path / "log"))
        S.finish(S.write_changelog(S.session_totals(log), changes, str(tmp_path / "state"), keys=["session_id", "user_id"], fold_every=3))
    folded = spark_rows(S.latest_versions(spark, changes, ["session_id", "user_id"]))
    whole = spark.read.parquet(changes)
    last = whole.groupBy("session_id", "user_id").agg(F.max("batch").alias("batch"))
    assert folded == spark_rows(whole.join(last, ["session_id", "user_id", "batch"]).select(*folded[0]))
    upto = spark.read.parquet(f"{changes}/_folded").agg(F.max("upto")).first()[0]
    assert upto >= 2
    for part in (tmp_path / f"changes/batch={upto - 1}").glob("*"):
        part.unlink()
    assert spark_rows(S.latest_versions(spark, changes, ["session_id", "user_id"])) == folded


STREAMED = {
    "tumbling_order_totals": order_jobs.tumbling_order_totals,
    "sliding_order_totals": order_jobs.sliding_order_totals,
    "order_session_windows": order_jobs.order_session_windows,
    "closed_window_sink": order_jobs.closed_window_sink,
    "order_session_labels": order_jobs.order_session_labels,
    "session_order_totals": order_jobs.session_order_totals,
}


@pytest.fixture(scope="module")
def many_files(spark, data_root):
    """The order log dealt to 200 files, each with records of all times."""
    folder = tempfile.mkdtemp(prefix="many-")
    log = spark.read.parquet(str(data_root / "sf0.001" / "order_log.parquet"))
    log.repartition(200, F.xxhash64("partition", "offset")).write.parquet(f"{folder}/order_log.parquet")
    return folder


@pytest.mark.parametrize("records", [20_000_000, 400])
@pytest.mark.parametrize("name", STREAMED)
def test_streams_give_the_same_rows_for_any_files_and_steps(spark, data_root, many_files, monkeypatch, name, records):
    once = STREAMED[name](spark, str(data_root / "sf0.001"))
    monkeypatch.setattr(S, "RECORDS_PER_STEP", records)
    assert spark_rows(STREAMED[name](spark, many_files)) == spark_rows(once)


def test_closed_windows_only(spark):
    log = _log(spark, [("u1", "a", 1, 0), ("u1", "b", 2, 1800 * 3)])
    src = _stream_folder(spark, log)
    out = tempfile.mkdtemp(prefix="out-")
    S.finish(S.write_files(S.closed_window_sums(S.read_log_stream(spark, src)), f"{out}/w", f"{out}/ck"))
    rows = spark.read.parquet(f"{out}/w").collect()
    assert [(r.window_start.replace(tzinfo=None), r.sum_quantity) for r in rows] == [(dt.datetime(2024, 3, 1, 0, 0), 1)]


def test_topic_sink_round_trip(spark, data_root):
    from emberlake.sources import log as topic

    data_dir = str(data_root / "sf0.01")
    log = spark.read.parquet(f"{data_dir}/order_log.parquet").select("key", "value")
    target = tempfile.mkdtemp(prefix="topic-") + "/t"
    topic.write_topic(log, "shop_orders", target)
    topic.write_topic(log, "shop_orders", target)
    back = topic.read_topic(spark, target)
    assert back.select("key", "value").exceptAll(log).count() == 0
    assert log.exceptAll(back.select("key", "value")).count() == 0
    per_key = back.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
