"""Changes to a lake that holds data, on all event files and on small made-up ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberlake.functions import events as E
from emberlake.operators import events as ops
from emberlake.plans import lake, lake_changes
from tests.support import spark_rows
from tests.test_repeated_loads import event, lines


@pytest.fixture(params=["sf0.001", "odd"])
def raw(spark, data_root, request):
    folder = str(data_root / request.param)
    return folder, spark.read.parquet(f"{folder}/game_event_lines.parquet")


def test_a_failed_delivery_is_undone_and_landed_again(spark, raw):
    folder, table = raw
    day, resent = E.landing_date(F.col("src_path")), F.col("src_path").endswith("-retry.json")
    counted = table.where(day.isNotNull()).groupBy(day.alias("d")).agg(F.count_if(~resent).alias("before"), F.count(F.lit(1)).alias("after"))
    want = {(r["d"], r["before"], r["before"], r["after"]) for r in counted.collect()}
    assert {tuple(r) for r in lake_changes.failed_landing_undo(spark, folder).collect()} == want


def test_a_day_of_many_files_is_listed_in_few_tasks(spark, tmp_path, monkeypatch):
    """One landing date with 40 made-up files; a task for each would report more than all file names."""
    monkeypatch.setattr(lake, "TASKS_PER_CORE", 1)
    bronze, context = str(tmp_path / "bronze"), spark.sparkContext
    lake.land_bronze(lines(spark, {f"data/2024-03-05/{i}.json": [f"line {i}"] for i in range(40)}), bronze)
    context.setJobGroup("listing", "")
    landed = lake.landed_text(spark, bronze)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert stages and sum(s.numTasks for s in stages) <= context.defaultParallelism
    assert sorted(r["value"] for r in landed.collect()) == sorted(f"line {i}" for i in range(40))


def test_widened_gold_equals_a_wide_load(spark, raw, tmp_path):
    folder, table = raw
    gold, bad = str(tmp_path / "gold"), str(tmp_path / "bad")
    lake.load_events_to_gold(table, gold, bad)
    before = lake.read_gold(spark, gold).count()
    report = lake_changes.widen_gold(spark, table, gold, bad).collect()
    typed = ops.with_gold_columns(table, "bigint", "double")
    assert spark_rows(lake.read_gold(spark, gold).select(*ops.GOLD_COLUMNS)) == spark_rows(ops.gold_rows(typed))
    assert spark.read.parquet(bad).count() == ops.quarantined_rows(typed).count()
    assert sum(r["rows_before"] for r in report) == before
    assert sum(r["rows_after"] for r in report) == ops.gold_rows(typed).count() and sum(r["rows_recovered"] for r in report) > 0
    again = lake_changes.widen_gold(spark, table, gold, bad)
    assert {(r["event_date"], r["rows_after"], r["greatest_int"]) for r in again.collect()} == {(r["event_date"], r["rows_after"], r["greatest_int"]) for r in report}


def test_purged_lake_equals_a_load_without_the_players(spark, raw, tmp_path):
    folder, table = raw
    players, out = spark.read.parquet(f"{folder}/players.parquet"), str(tmp_path)
    lake.add_event_files(spark, table, out)
    report = lake_changes.purge_players(spark, players, out).collect()
    known = {r["user_id"] for r in players.collect()}
    events = ops.gold_events(table.where(E.landing_date(F.col("src_path")).isNotNull())).select("user_id", lake_changes.event_date()).collect()
    want = {}
    for user, day in events:
        row = want.setdefault(day, [0, 0, set()])
        row[0] += 1
        if user not in known:
            row[1] += 1
            row[2].add(user)
    assert {tuple(r) for r in report} == {(day, n, lost, n - lost, len(who)) for day, (n, lost, who) in want.items()}
    anew = ops.gold_events(lake.read_landed(spark, f"{out}/bronze"))
    assert spark_rows(lake.read_gold(spark, f"{out}/gold").select(*ops.GOLD_COLUMNS)) == spark_rows(anew)
    assert all(r["rows_removed"] == 0 for r in lake_changes.purge_players(spark, players, out).collect())


def test_purge_reaches_bad_lines_and_leaves_other_files_alone(spark, tmp_path):
    """A made-up lake with a player who isn't known (9), also in a rejected line and as a file's only one."""
    day, out = "2024-03-05", str(tmp_path)
    files = {
        f"data/{day}/a/e.json": [event("a", day, user_id=9)],
        f"data/{day}/b/e.json": [event("b", day), event("c", day, user_id=9, event_attribute={"x": None}), "broken", ""],
        f"data/{day}/c.json": [event("d", "2024-03-04")],
    }
    lake.add_event_files(spark, lines(spark, files), out)
    stored = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*") if p.is_file() and ("c.json" in str(p) or "day=4" in str(p))}
    players = spark.createDataFrame([(3,)], "user_id long")
    report = [tuple(r) for r in lake_changes.purge_players(spark, players, out).orderBy("event_date").collect()]
    assert report == [(dt.date(2024, 3, 4), 1, 0, 1, 0), (dt.date(2024, 3, 5), 2, 1, 1, 1)]
    assert sorted(r["line"] for r in lake.read_landed(spark, f"{out}/bronze").collect()) == sorted(["", "broken", files[f"data/{day}/b/e.json"][0], *files[f"data/{day}/c.json"]])
    assert sorted(r["line"] for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["", "broken"]
    assert stored and all(p.stat().st_mtime_ns == at for p, at in stored.items())
