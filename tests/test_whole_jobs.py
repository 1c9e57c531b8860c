"""Jobs from raw input to report.  All rows are made up for the tests; results are worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from emberlake import schemas
from emberlake.functions import events as E
from emberlake.operators import events as event_ops
from emberlake.operators import markets as M
from emberlake.plans import lake, order_jobs, portfolio
from emberlake.sources import files
from tests.support import spark_rows
from tests.test_repeated_loads import event, lines

MARCH = {day: dt.date(2024, 3, day) for day in range(1, 32)}
NOON = int(dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
DAY_MS = 86_400_000


@pytest.mark.parametrize(
    "literal,slot",
    [
        ("7", ("int_value", 7)),
        ("9223372036854775807", ("int_value", 2**63 - 1)),
        ("9223372036854775808", None),  # an integer beyond 64 bits
        ("1" * 42, None),
        ("12345678901234567890.0", ("float_value", 12345678901234567890.0)),
        ("1e30", ("float_value", 1e30)),
        ("-5.0", ("float_value", -5.0)),
        ('"12"', ("string_value", "12")),
    ],
)
def test_numbers_are_typed_by_their_literal(spark, literal, slot):
    line = event("a", "2024-03-01").replace("[]", f'{{"n": 1, "n": {literal}}}')
    parsed = E.with_attribute_columns(E.usable_events(lines(spark, {"f": [line]})))
    wide, narrow = parsed.select(E.typed_attributes(int_type="bigint", float_type="double").alias("w"), E.typed_attributes().alias("n")).first()
    if slot is None:
        assert wide is None and narrow is None
        return
    name, value = slot
    assert len(wide) == 1 and wide[0][name] == value
    assert sum(v is not None for v in wide[0]) == 2  # the key and one slot
    if name != "int_value" or value < 2**31:
        assert narrow[0][name] == pytest.approx(value)


def test_number_summary_skips_what_is_no_number(spark):
    attributes = [{"n": 1, "s": "12", "b": True}, {"n": 4_000_000_000, "x": None}, {"n": 2.5, "o": {"n": 9}}, []]
    rows = lines(spark, {"f": [event(f"e{i}", "2024-03-01", event_attribute=a) for i, a in enumerate(attributes)]})
    (row,) = event_ops.attribute_number_summary(rows).collect()
    assert tuple(row)[:6] == ("play", "n", 3, 2, 1.0, 4e9)
    assert row["avg_value"] == pytest.approx((1 + 4e9 + 2.5) / 3)


def test_lake_job_reports_each_landing_day(spark, tmp_path):
    first, second = "data/2024-03-05/events-1.json", "data/2024-03-05/events 2.json"
    rows = lines(spark, {
        first: [event("a", "2024-03-05"), event("a", "2024-03-05"), ""],
        second: [event("b", "2024-03-04"), "{"],
        "data/2024-03-06/events-3.json": [event("c", "2024-03-04")],
        "data/unsorted/events-4.json": [event("d", "2024-03-05")],
    })
    players = spark.createDataFrame([(1, None, None, "F", "Peru")], "user_id long, birthday date, sign_in_date date, sex string, country string")
    for _ in range(2):
        report = sorted(tuple(r) for r in lake.run_lake(spark, rows, players, str(tmp_path)).collect())
        assert report == [(MARCH[5], 2, 5, 3, 2, True), (MARCH[6], 1, 1, 1, 0, False)]
    failed = {(r["part"], r["check"]) for r in spark.read.parquet(str(tmp_path / "checks")).where("not passed").collect()}
    assert failed == {("snapshot", "not_null:birthday"), ("snapshot", "not_null:sign_in_date"), ("paths", "landed_path_pattern")}


def test_added_files_keep_what_the_lake_holds(spark, tmp_path):
    before = lines(spark, {"data/2024-03-05/events-1.json": [event("a", "2024-03-05"), event("b", "2024-03-04"), "bad"]})
    again = lines(spark, {"data/2024-03-05/events-1-retry.json": [event("a", "2024-03-05"), "worse"]})

    def held():
        gold, bad = (spark.read.parquet(str(tmp_path / part)) for part in ("gold", "quarantine"))
        bronze = lake.read_landed(spark, str(tmp_path / "bronze")).count()
        return sorted(r["event_id"] for r in gold.collect()), sorted(r["line"] for r in bad.collect()), bronze

    lake.add_event_files(spark, before, str(tmp_path))
    assert held() == (["a", "b"], ["bad"], 3)
    for _ in range(2):
        lake.add_event_files(spark, again, str(tmp_path))
        assert held() == (["a", "a", "b"], ["bad", "worse"], 5)


def test_scheduled_job_skips_dates_without_positions(spark, tmp_path):
    ticks = [("KRON", 2.0, NOON), ("KRON", 3.0, NOON), ("OTHER", 5.0, NOON + 3_600_000), ("KRON", 9.0, NOON + DAY_MS), ("KRON", 4.0, NOON + 2 * DAY_MS)]
    ticks = spark.createDataFrame([(s, p, 1.0, p, t) for s, p, t in ticks], schemas.TICK)
    files.write_avro(ticks, str(tmp_path / "ticks"))
    positions = spark.createDataFrame(
        [(1, "KRON", 2.0, MARCH[4]), (1, "USDT", 1.0, MARCH[4]), (2, "GONE", 1.0, MARCH[4]), (1, "KRON", 1.0, MARCH[6])], schemas.POSITION
    )
    for _ in range(2):
        report = portfolio.run_schedule(spark, positions, str(tmp_path / "ticks"), "2024-03-04", "2024-03-06", str(tmp_path / "run"))
        assert sorted(tuple(r) for r in report.collect()) == [
            (MARCH[4], "done", 3, 3, 2, 2, 7.0),
            (MARCH[5], "skipped", 0, 1, 0, 0, None),
            (MARCH[6], "done", 1, 1, 1, 1, 4.0),
        ]


def test_holdings_and_prices_are_carried_over(spark):
    ticks = spark.createDataFrame(
        [("KRON", 2.0, 1.0, 1.0, NOON - 9 * DAY_MS, 1), ("KRON", 3.0, 1.0, 1.0, NOON + DAY_MS, 2)],
        "symbol string, price float, qty float, base_qty float, time long, trade_id long",
    )
    positions = spark.createDataFrame(
        [(1, "KRON", 10.0, dt.date(2024, 2, 1)), (1, "USDT", 1.0, MARCH[6]), (2, "GONE", 1.0, MARCH[5])], schemas.POSITION
    )
    found = sorted(tuple(r) for r in M.portfolio_as_of(positions, ticks, "2024-03-04", "2024-03-06").collect())
    old = dt.date(2024, 2, 1)
    assert found == [
        (MARCH[4], 1, old, 20.0), (MARCH[5], 1, old, 30.0), (MARCH[5], 2, MARCH[5], None), (MARCH[6], 1, MARCH[6], 1.0), (MARCH[6], 2, MARCH[5], None)
    ]


def test_feed_comes_back_as_totals(spark, tmp_path):
    def order(order_id, time, quantity=1, **more):
        return json.dumps({"order_id": order_id, "product_id": "p", "quantity": quantity, "timestamp": time} | more)

    feed = [order("o1", "2024-03-04 00:29:59"), order("o1", "2024-03-04T00:00:00Z", 4), order("o2", 1709512200000, None), order("o3", None), order("o4", 1709512200000) + " {"]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(feed)], schemas.FEED_LINE)
    found = order_jobs.run_feed_totals(spark, frame.repartition(5), str(tmp_path))
    rows = {r["window_start"].strftime("%H:%M"): (r["sum_quantity"], r["order_ids"], len(r["timestamps"])) for r in found.collect()}
    assert rows == {"00:00": (5, ["o1"], 2), "00:30": (None, ["o2"], 1)}
    reasons = spark.read.parquet(str(tmp_path / "rejected")).select(F.sort_array(F.collect_list("reason"))).first()[0]
    assert reasons == ["no_event_time", "not_json"]


def test_equal_lines_are_one_version(spark):
    path, other = "data/2024-03-05/events-1.json", "data/2024-03-05/events-1-retry.json"
    rows = lines(spark, {path: [event("a", "2024-03-05"), event("b", "2024-03-05")], other: [event("a", "2024-03-05"), event("b", "2024-03-06")]})
    found = spark_rows(event_ops.unique_events(rows).select("event_id", "src_path", "line_no", "deliveries", "versions"))[1]
    assert found == [("a", other, 1, 2, 1), ("b", other, 2, 2, 2)]
