"""Second loads, part files, several micro-batches and strict JSON.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from emberlake.operators import events as event_ops
from emberlake.operators import reviews as R
from emberlake.plans import lake, order_jobs, portfolio, review_jobs
from emberlake.streaming import orders as S
from tests.support import spark_rows


def event(event_id, day, **fields):
    body = {"event_id": event_id, "event_type": "play", "timestamp": f"{day} 10:00:00", "user_id": 3, "event_attribute": []}
    return json.dumps(body | fields)


def lines(spark, files):
    rows = [(path, i + 1, line) for path, body in files.items() for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "src_path string, line_no int, line string")


def test_second_file_of_a_day_joins_the_first_in_bronze(spark, tmp_path):
    for name in ("events-1.json", "events-2.json", "events-2.json"):
        lake.land_bronze(lines(spark, {f"data/2024-03-02/{name}": [name, "x"]}), str(tmp_path / "bronze"))
    landed = sorted(r["line"] for r in lake.read_landed(spark, str(tmp_path / "bronze")).collect())
    assert landed == ["events-1.json", "events-2.json", "x", "x"]


def test_files_with_one_name_stay_apart_in_bronze(spark, tmp_path):
    files = {f"data/2024-03-02/{folder}/e.json": [f"{folder} ", "", "\t"] for folder in ("a", "b")}
    for _ in range(2):
        lake.land_bronze(lines(spark, files), str(tmp_path / "bronze"))
    found = [(r["src_path"], r["line"]) for r in lake.read_landed(spark, str(tmp_path / "bronze")).collect()]
    assert sorted(found) == sorted((path, line) for path, body in files.items() for line in body)


def test_a_refused_delivery_leaves_nothing(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    lake.land_bronze(lines(spark, {"data/2024-03-02/a.json": ["kept"]}), bronze)
    before = sorted(str(p) for p in (tmp_path / "bronze").rglob("*"))

    def refuse(written):
        assert sorted(r["value"] for r in written.collect()) == ["new", "newer"]
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        lake.land_bronze(lines(spark, {"data/2024-03-02/a.json": ["newer"], "data/2024-03-03/b.json": ["new"]}), bronze, accept=refuse)
    assert sorted(str(p) for p in (tmp_path / "bronze").rglob("*")) == before
    assert [r["line"] for r in lake.read_landed(spark, bronze).collect()] == ["kept"]


def test_a_merge_reads_only_the_dates_it_touches(spark, tmp_path):
    gold = str(tmp_path / "gold")
    first = {f"data/2024-03-0{d}/e.json": [event(f"e{d}", f"2024-03-0{d}")] for d in (1, 2, 3)}
    lake.merge_files(spark, lake.ops.gold_rows(lake.ops.with_gold_columns(lines(spark, first)), lake.LINEAGE),
                     lines(spark, first).select("src_path").distinct(), gold, ["year", "month", "day"])
    [untouched] = (tmp_path / "gold/year=2024/month=3/day=1").glob("*.parquet")
    good = untouched.read_bytes()
    footer = int.from_bytes(good[-8:-4], "little") + 8
    untouched.write_bytes(good[:4] + b"\0" * (len(good) - 4 - footer) + good[-footer:])  # its rows can't be read any more
    (untouched.parent / f".{untouched.name}.crc").unlink(missing_ok=True)
    lake.merge_landing_day(spark, lines(spark, {"data/2024-03-03/e.json": [event("new", "2024-03-02")]}), gold, "2024-03-03")
    assert sorted(r["event_id"] for r in lake.gold_for_dates(spark, gold, "2024-03-02", "2024-03-03").collect()) == ["e2", "new"]


def test_quarantine_keeps_earlier_days(spark, tmp_path):
    gold, bad = str(tmp_path / "gold"), str(tmp_path / "bad")
    for day in ("2024-03-01", "2024-03-02", "2024-03-02"):
        lake.load_events_to_gold(lines(spark, {f"data/{day}/events-1.json": [event("a", day), "broken"]}), gold, bad)
    assert spark.read.parquet(bad).count() == 2 and lake.read_gold(spark, gold).count() == 2


def test_corrected_file_replaces_its_rows_on_every_date(spark, tmp_path):
    gold, path = str(tmp_path / "gold"), "data/2024-03-05/events-1.json"
    other = {"data/2024-03-05/events-2.json": [event("c", "2024-03-05")]}
    first = {path: [event("a", "2024-03-04"), event("b", "2024-03-05")]} | other
    lake.merge_landing_day(spark, lines(spark, first), gold, "2024-03-05")
    corrected = lines(spark, {path: [event("b2", "2024-03-05")]})
    for _ in range(2):
        lake.merge_landing_day(spark, corrected, gold, "2024-03-05")
    assert sorted(r["event_id"] for r in lake.read_gold(spark, gold).collect()) == ["b2", "c"]


def test_unreadable_gold_is_an_error(spark, tmp_path):
    (tmp_path / "gold").mkdir()
    (tmp_path / "gold" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        lake.merge_landing_day(spark, lines(spark, {"data/2024-03-05/e.json": [event("a", "2024-03-05")]}), str(tmp_path / "gold"), "2024-03-05")


@pytest.mark.parametrize(
    "line,usable",
    [
        (event("a", "2024-03-01"), True),
        (event("a", "2024-03-01") + " trailing", False),
        (event("a", "2024-03-01") + event("b", "2024-03-01"), False),
        (event("a", "2024-03-01") + "]", False),
        (event("a", "2024-03-01", timestamp="2024-03-01 10:00:00\n"), False),
    ],
)
def test_a_line_is_exactly_one_event(spark, line, usable):
    assert event_ops.gold_events(lines(spark, {"data/2024-03-01/e.json": [line]})).count() == usable


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    """The review, order and feed tables as folders of several part files."""
    folder = tmp_path_factory.mktemp("parts")
    for table in ("reviews", "order_log", "order_feed"):
        spark.read.parquet(str(data_root / f"sf0.001/{table}.parquet")).repartition(5).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [review_jobs.review_scan, review_jobs.helpful_reviews, review_jobs.review_word_count, order_jobs.tumbling_order_totals,
     order_jobs.order_log_to_table, order_jobs.line_stream_passthrough],
)
def test_part_files_hold_the_same_table(spark, data_root, part_files, job):
    whole = spark_rows(job(spark, str(data_root / "sf0.001")))
    assert whole[1] and spark_rows(job(spark, part_files)) == whole


def test_counts_survive_their_text_form(spark):
    counts = spark.createDataFrame([("a\\nb", 1), ("x\ny\\", 2), ("", 3), ("t\tt\r", 4)], "word string, count long")
    assert spark_rows(R.counts_from_lines(R.count_lines(counts))) == spark_rows(counts)


def test_sessions_over_many_batches_with_late_rows(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    minutes = [[0, 4], [300], [5, 303], [320, 900], [899, 10], [905]]  # 5 and 10 are hours late
    for i, batch in enumerate(minutes):
        rows = [(None, json.dumps({"order_id": f"o{m}", "user_id": "u", "quantity": 1}).encode(), "t", 0, m, start + dt.timedelta(minutes=m), 0) for m in batch]
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"log/batch{i}"))
    for job, write in ((S.session_labels, S.write_files), (S.session_totals, S.write_changelog)):
        log = S.read_log_stream(spark, str(tmp_path / "log/*"), max_files_per_trigger=1)
        S.finish(write(job(log), str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}-state")))
    labels = {r["order_id"]: r["session_id"] for r in spark.read.parquet(str(tmp_path / "session_labels")).collect()}
    assert labels["o0"] == labels["o4"] == "u-20240301000000"
    assert labels["o300"] == labels["o303"] == "u-20240301050000"
    assert labels["o320"] == "u-20240301052000" and labels["o900"] == labels["o905"] == "u-20240301150000"


def test_backfill_returns_the_dates_asked_for(spark, tmp_path):
    day = dt.date(2024, 3, 4)
    noon = int(dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    ticks = spark.createDataFrame(
        [("KRON", 2.0, 1.0, 2.0, noon + d * 86_400_000, d) for d in range(2)],
        "symbol string, price float, qty float, base_qty float, time long, trade_id long",
    )
    positions = spark.createDataFrame([(1, "KRON", 3.0, day), (1, "KRON", 5.0, day + dt.timedelta(1))], "user_id long, symbol string, position float, last_updated date")
    asked = [("2024-03-10", "2024-03-10", []), ("2024-03-04", "2024-03-04", [6.0]), ("2024-03-05", "2024-03-05", [10.0])]
    for start, end, values in asked:
        found = portfolio.run_backfill(spark, positions, ticks, start, end, str(tmp_path / "out")).collect()
        assert [float(r["total_value"]) for r in found] == values


def test_daily_job_and_backfill_share_their_folders(spark, tmp_path):
    day, noon = dt.date(2024, 3, 4), 1709553600000
    ticks = spark.createDataFrame([("KRON", 2.0, 1.0, 2.0, noon, 1)], "symbol string, price float, qty float, base_qty float, time long, trade_id long")
    out = str(tmp_path / "out")
    for held, job in ((3.0, "backfill"), (4.0, "daily"), (5.0, "backfill")):
        positions = spark.createDataFrame([(1, "KRON", held, day)], "user_id long, symbol string, position float, last_updated date")
        if job == "daily":
            portfolio.run_daily(spark, positions, ticks, "2024-03-04", out)
        else:
            portfolio.run_backfill(spark, positions, ticks, "2024-03-03", "2024-03-05", out)
        values = spark.read.parquet(f"{out}/values/2024/03/04").collect()
        assert [tuple(v) for v in values] == [(1, 2 * held)]
        assert portfolio.read_bars(spark, f"{out}/bars/2024/03/04").count() == 1


def test_gold_loads_from_bronze_and_from_raw_files(spark, tmp_path):
    body = [event("a", "2024-03-04"), "broken", event("b", "2024-03-05")]
    lake.land_bronze(lines(spark, {"data/2024-03-05/events 1.json": body}), str(tmp_path / "bronze"))
    raw = tmp_path / "raw/data/2024-03-05"
    raw.mkdir(parents=True)
    (raw / "events-1.json").write_text("\n".join(body))
    for name, read in (("bronze", lake.read_landed), ("raw", lake.read_event_files)):
        found = read(spark, str(tmp_path / name))
        assert "data/2024-03-05/events" in found.first()["src_path"]
        lake.load_events_to_gold(found, str(tmp_path / f"{name}-gold"), str(tmp_path / f"{name}-bad"))
        assert sorted(r["event_id"] for r in lake.read_gold(spark, str(tmp_path / f"{name}-gold")).collect()) == ["a", "b"]
        assert [r["line"] for r in spark.read.parquet(str(tmp_path / f"{name}-bad")).collect()] == ["broken"]
