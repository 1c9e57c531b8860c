"""Reports over a small folder of made-up tables; all expected results are worked out by hand."""

import datetime as dt
import json

import pytest

from emberlake import schemas
from emberlake.operators import reviews as R
from emberlake.plans import event_reports, lake, order_jobs, portfolio, review_jobs

MIDNIGHT = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _event(event_id, kind, time, user, attribute):
    return json.dumps({"event_id": event_id, "event_type": kind, "timestamp": time, "user_id": user, "event_attribute": attribute})


def _order(order_id, product, quantity, **fields):
    return json.dumps({"order_id": order_id, "user_id": "u1", "product_id": product, "quantity": quantity} | fields)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    first, second = "data/2024-03-05/events-1.json", "data/2024-03-06/events-2.json"
    lines = [
        (first, 1, _event("e1", "purchase", "2024-03-04 08:00:00", 1, {"revenue": 10.5})),
        (first, 2, _event("e2", "purchase", "2024-03-04 09:00:00", 1, {"revenue": 2})),
        (first, 3, _event("e3", "purchase", "2024-03-04 10:00:00", 2, {"revenue": "7"})),
        (first, 4, _event("e4", "purchase", "2024-03-04 11:00:00", 2, {"revenue": None})),
        (first, 5, _event("e5", "play", "2024-03-05 00:00:00", 3, [])),
        (second, 1, _event("e6", "play", "2024-03-04 23:59:59", 3, {})),
        (second, 2, '{"event_id": "e7", '),
        ("data/unsorted/events-3.json", 1, ""),
    ]
    log = [(5, "o1", 2), (29, "o2", 3), (29, "o2", 3), (30, "o3", 5)]
    tables = {
        "game_event_lines": (lines, "src_path string, line_no int, line string"),
        "players": ([(1, dt.date(2000, 1, 2), None, "F", "Peru")], "user_id long, birthday date, sign_in_date date, sex string, country string"),
        "order_log": (
            [(b"u1", _order(o, "SKU-1", q).encode(), "t", 0, i, MIDNIGHT + dt.timedelta(minutes=m), 0) for i, (m, o, q) in enumerate(log)],
            schemas.LOG_RECORD,
        ),
        "order_feed": (
            [
                ("f", 1, _order("o1", "SKU-1", 1, timestamp=1709510400000, key="u1")),
                ("f", 2, _order("o2", "SKU-1", 1, timestamp="2024-03-04T00:00:01Z")),
                ("f", 3, _order("o3", "SKU-1", 1, timestamp="2024-03-04 00:00:02")),
                ("f", 4, _order("o4", "SKU-1", 1)),
                ("f", 5, "{"),
            ],
            schemas.FEED_LINE,
        ),
        "positions": ([(1, "KRON", 0.1, dt.date(2024, 3, 15)), (1, "KRON", 9.0, dt.date(2024, 3, 14))], schemas.POSITION),
        "ticks": ([], "symbol string, price float, qty float, base_qty float, time long, trade_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def _ids(frame):
    return sorted(r["event_id"] for r in frame.collect())


def test_purchase_revenue_counts_numbers_only(spark, folder):
    assert [tuple(r) for r in event_reports.purchase_revenue_daily(spark, folder).collect()] == [(dt.date(2024, 3, 4), 4, 2, 12.5)]


def test_event_date_parts(spark, folder):
    parts = {r["event_id"]: tuple(r)[3:] for r in event_reports.event_date_parts(spark, folder).collect()}
    assert len(parts) == 6
    assert parts["e5"] == (dt.datetime(2024, 3, 5), 2024, 3, 5, "2024-03-05", "2024", "03", "05")


def test_json_scans(spark, folder):
    declared = {r["event_id"]: r for r in event_reports.event_json_scan(spark, folder).collect()}
    assert len(declared) == 6 and declared["e2"]["user_id"] == 1
    assert json.loads(declared["e1"]["event_attribute"]) == {"revenue": 10.5}
    inferred = event_reports.event_json_inferred_scan(spark, folder)
    assert _ids(inferred) == sorted(declared) and dict(inferred.dtypes)["user_id"] == "bigint"


def test_landed_paths_are_checked(spark, folder):
    check = event_reports.landed_path_check(spark, folder).first()
    assert (check["files"], check["violations"], check["passed"]) == (3, 1, False)


def test_gold_tables(spark, folder):
    assert _ids(lake.gold_events_for_dates(spark, folder)) == ["e5"]
    assert _ids(lake.events_gold_incremental(spark, folder, "2024-03-06")) == ["e1", "e2", "e3", "e5", "e6"]
    by_user = sorted((r["event_type"], r["user_id"], r["event_id"]) for r in lake.events_by_type_and_user(spark, folder).collect())
    assert by_user == [("play", 3, "e5"), ("play", 3, "e6"), ("purchase", 1, "e1"), ("purchase", 1, "e2"), ("purchase", 2, "e3")]
    assert all(r["passed"] for r in lake.gold_schema_check(spark, folder).collect())


def test_several_tasks_write_the_folders_of_types_and_users(spark, tmp_path):
    """Made-up players; however little they bring, their folders are dealt to several tasks."""
    gold = spark.range(40).selectExpr("'play' event_type", "id user_id", "1 year", "1 month", "1 day", "string(id) event_id")
    lake.write_by_type_and_user(gold, str(tmp_path))
    files = list(tmp_path.glob("event_type=play/user_id=*/*.parquet"))
    assert len(files) == 40
    assert len({file.name.split("-")[1] for file in files}) > 4


def test_bronze_manifest(spark, folder):
    found = {r["src_path"]: (r["status"], r["landing_date"], r["lines"]) for r in lake.bronze_landing(spark, folder).collect()}
    assert found == {
        "data/2024-03-05/events-1.json": ("landed", dt.date(2024, 3, 5), 5),
        "data/2024-03-06/events-2.json": ("landed", dt.date(2024, 3, 6), 2),
        "data/unsorted/events-3.json": ("rejected", None, 1),
    }


def test_player_snapshot(spark, folder):
    (player,) = lake.player_snapshot(spark, folder).collect()
    assert tuple(player) == (1, '{"user_id":1,"birthday":"2000-01-02","sign_in_date":null,"sex":"F","country":"Peru"}')


def test_position_extract(spark, folder):
    (row,) = portfolio.positions_for_date(spark, folder).collect()
    assert (row["user_id"], row["symbol"], row["last_updated"], row["folder"]) == (1, "KRON", dt.date(2024, 3, 15), "2024/03/15")


def test_order_windows(spark, folder):
    half_hours = {r["window_start"].minute: (r["sum_quantity"], r["order_ids"]) for r in order_jobs.tumbling_order_totals(spark, folder).collect()}
    assert half_hours == {0: (8, ["o1", "o2"]), 30: (5, ["o3"])}
    sliding = {r["window_start"].minute: r["sum_quantity"] for r in order_jobs.sliding_order_totals(spark, folder).collect()}
    assert sliding == {4: 2, 5: 2, 28: 6, 29: 11, 30: 5}


def test_order_table(spark, folder):
    rows = sorted((r["offset"], r["order_id"], r["event_date"]) for r in order_jobs.order_log_to_table(spark, folder).collect())
    assert rows == [(i, o, dt.date(2024, 3, 4)) for i, o in enumerate(["o1", "o2", "o2", "o3"])]


def test_feed_times_and_records(spark, folder):
    times = {r["order_id"]: r["event_time"] for r in order_jobs.order_event_time(spark, folder).collect()}
    midnight = MIDNIGHT.replace(tzinfo=None)
    assert times == {"o1": midnight, "o2": midnight + dt.timedelta(seconds=1), "o3": midnight + dt.timedelta(seconds=2), "o4": None}
    records = {r["line_no"]: r["key"] and bytes(r["key"]) for r in order_jobs.order_record_encoding(spark, folder).collect()}
    assert records == {1: b"u1", 2: None, 3: None}
    assert order_jobs.line_stream_passthrough(spark, folder).count() == 5


def test_distinctive_words_and_their_coverage(spark):
    reviews = spark.createDataFrame(
        [("P1", "C", "r1", "a a a b b c"), ("P2", "C", "r2", "a d d"), ("P3", "C", "r3", None)],
        "product_id string, product_category string, review_id string, review_body string",
    )
    words = [(r["rank"], r["word"], r["count"]) for r in R.distinctive_for_product(reviews, "P1", corpus_top=1).orderBy("rank").collect()]
    assert words == [(1, "b", 2), (2, "c", 1)]
    by = [R.distinctive_by(reviews, column, corpus_top=1) for column in ("product_id", "product_category")]
    assert [tuple(r) for r in R.distinctive_coverage(*by).collect()] == [("product", "P2", 1), ("product", "P1", 2), ("category", "C", 3)]


def test_preview_shows_rows_of_the_table(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    preview = review_jobs.review_preview(spark, data_dir, 7)
    assert preview.count() == 7 and preview.exceptAll(spark.read.parquet(f"{data_dir}/reviews.parquet")).count() == 0
