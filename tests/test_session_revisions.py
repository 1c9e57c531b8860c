"""Sessions under late orders, against sessions computed anew after every fetch."""

import datetime as dt

import pytest

from emberlake import schemas
from emberlake.plans import order_jobs
from emberlake.streaming import orders as S


def plain_revisions(rows):
    """``rows`` are (fetch_no, event_time, order_id, user_id, quantity)."""
    gap, published, standing = dt.timedelta(minutes=10), {}, {}
    for fetch in sorted({r[0] for r in rows}):
        by_user = {}
        for r in rows:
            if r[0] <= fetch and r[3] is not None:
                by_user.setdefault(r[3], []).append(r)
        standing = {}
        for user, orders in by_user.items():
            last = None
            for r in sorted(orders, key=lambda r: r[1]):
                if last is None or r[1] - last >= gap:
                    key = (user, f"{user}-{r[1]:%Y%m%d%H%M%S}")
                    standing[key] = []
                standing[key].append(r)
                last = r[1]
        for key in standing:
            published.setdefault(key, [fetch, None])
        for key, times in published.items():
            if key not in standing and times[1] is None:
                times[1] = fetch
    out = set()
    for (user, session_id), (first, withdrawn) in published.items():
        start = dt.datetime.strptime(session_id[-14:], "%Y%m%d%H%M%S")
        for (owner, current), orders in standing.items():
            times = [r[1].replace(microsecond=0) for r in orders]
            if owner == user and min(times) <= start <= max(times):
                known = [r[4] for r in orders if r[4] is not None]
                ids = {r[2] for r in orders if r[2] is not None}
                out.add((user, session_id, first, withdrawn, current, len(ids), sum(known) if known else None))
    return out


def arrivals(spark, orders):
    """Made-up orders of one user: (fetch, minute, quantity)."""
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f, day + dt.timedelta(minutes=m), f"o{i}", "u", "p", q) for i, (f, m, q) in enumerate(orders)]
    return spark.createDataFrame(rows, schemas.ORDER_ARRIVAL)


@pytest.mark.parametrize("records", [1, 1000])
def test_a_late_order_joins_and_moves_sessions(spark, tmp_path, monkeypatch, records):
    """Sessions at minutes 0 and 15; fetch 2 bridges them, fetch 3 starts the later one of another pair earlier."""
    monkeypatch.setattr(S, "RECORDS_PER_STEP", records)
    rows = arrivals(spark, [(1, 0, 1), (1, 15, 2), (1, 60, None), (2, 8, 4), (3, 55, None), (3, 70, None)])
    found = {tuple(r)[1:] for r in order_jobs.run_session_revisions(spark, rows, str(tmp_path)).collect()}
    first, second = "u-20240301000000", "u-20240301001500"
    assert found == {
        (first, 1, None, first, 3, 7),
        (second, 1, 2, first, 3, 7),
        ("u-20240301010000", 1, 3, "u-20240301005500", 2, None),
        ("u-20240301005500", 3, None, "u-20240301005500", 2, None),
        ("u-20240301011000", 3, None, "u-20240301011000", 1, None),
    }
    standing = spark.read.parquet(str(tmp_path / "standing"))
    assert {r["session_id"] for r in standing.collect()} == {first, "u-20240301005500", "u-20240301011000"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_of_a_table(spark, data_root, monkeypatch, folder):
    table = spark.read.parquet(str(data_root / folder / "order_arrivals.parquet"))
    monkeypatch.setattr(S, "RECORDS_PER_STEP", table.count() // 4)
    rows = [tuple(r) for r in table.select("fetch_no", "event_time", "order_id", "user_id", "quantity").collect()]
    found = order_jobs.order_session_revisions(spark, str(data_root / folder)).collect()
    assert found and {tuple(r) for r in found} == plain_revisions(rows) and len(set(found)) == len(found)


@pytest.mark.parametrize("records", [10, 1000])
def test_users_of_a_group_keep_their_own_sessions(spark, tmp_path, monkeypatch, records):
    """Made-up orders of five users with one state group; every third fetch brings an early order."""
    monkeypatch.setattr(S, "RECORDS_PER_STEP", records)
    monkeypatch.setattr(S, "USER_GROUPS", 1)
    day = dt.datetime(2024, 3, 1)
    rows = [(1 + i // 10, day + dt.timedelta(minutes=(i * 37) % 90), f"o{i % 25}", f"u{i % 5}", i % 4 or None) for i in range(30)]
    orders = spark.createDataFrame([(i, f, t.replace(tzinfo=dt.timezone.utc), o, u, "p", q) for i, (f, t, o, u, q) in enumerate(rows)], schemas.ORDER_ARRIVAL)
    found = {tuple(r) for r in order_jobs.run_session_revisions(spark, orders, str(tmp_path)).collect()}
    assert found == plain_revisions(rows)
