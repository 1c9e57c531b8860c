"""Order sessions that stay right while orders arrive late.

A late order can join a published session, start it earlier, or bridge two.
So each user's sessions are kept as state across micro-batches and
restarts, one entry per session.  A fetch changes only the entries near its own
orders, and every change to what was published comes out as a revision.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from emberlake import schemas
from emberlake.streaming.orders import session_id, user_group

REVISIONS = (
    "user_id string, session_id string, first_fetch int, withdrawn_fetch int, current_id string, orders bigint, total_quantity bigint"
)
#: A user's sessions: first and last order time in microseconds, what else is known of them, and the
#: sessions that were withdrawn in their favour.
SESSIONS = (
    "sessions array<struct<start_us bigint, end_us bigint, first_fetch int, order_ids array<string>, quantity bigint, has_quantity boolean, "
    "old array<struct<session_id string, first_fetch int, withdrawn_fetch int>>>>"
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def stored_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which state of several entries per key needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


class SessionRevisions(StatefulProcessor):
    """Keeps the sessions of a group of users.  Orders ``gap_us`` or more apart are in different ones."""

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.users = handle.getMapState("users", "user_id string", SESSIONS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        orders = pd.concat(list(rows), ignore_index=True)
        quantity = orders["quantity"].astype(object).where(orders["quantity"].notna(), None)
        columns = (orders["user_id"], orders["fetch_no"].tolist(), orders["time_us"].tolist(), orders["order_id"], quantity)
        revisions = []
        for user, arrived in groupby(sorted(zip(*columns), key=itemgetter(0, 1, 2)), key=itemgetter(0)):
            # Each call to the state costs more than the work on a session, so a user's are read and stored at once.
            stored = self.users.getValue((user,)) if self.users.containsKey((user,)) else ([],)
            standing = {(s, e): (first, set(ids), *totals, [tuple(o) for o in old]) for s, e, first, ids, *totals, old in stored[0]}
            # Of several fetches in one micro-batch, the last one's word on a session counts.
            last = {}
            for fetch, part in groupby(arrived, key=itemgetter(1)):
                last |= {row[1]: row for row in self._fetched(user, fetch, [order[2:] for order in part], standing)}
            self.users.updateValue((user,), ([(*span, first, sorted(ids), *rest) for span, (first, ids, *rest) in standing.items()],))
            revisions += last.values()
        names = [part.split()[0] for part in REVISIONS.split(", ")]
        yield pd.DataFrame(revisions, columns=names).astype({"withdrawn_fetch": "Int32", "total_quantity": "Int64"})

    def close(self) -> None:
        pass

    def _fetched(self, user: str, fetch: int, arrived: list[tuple], standing: dict) -> Iterator[tuple]:
        """Add the orders of one fetch, in the order of time, and yield the revisions of the sessions that they touch."""
        # Orders that are close to each other first form runs, which then join the standing sessions near them.
        runs: list[list[tuple]] = []
        for order in arrived:
            if not runs or order[0] - runs[-1][-1][0] >= self.gap_us:
                runs.append([])
            runs[-1].append(order)
        pieces = [(s, e, None) for s, e in standing] + [(run[0][0], run[-1][0], run) for run in runs]
        groups: list[list[tuple]] = []
        end = None
        for piece in sorted(pieces, key=itemgetter(0, 1)):
            if end is None or piece[0] - end >= self.gap_us:
                groups.append([])
                end = piece[1]
            groups[-1].append(piece)
            end = max(end, piece[1])
        for group in groups:
            if any(run is not None for _, _, run in group):
                yield from self._joined(user, fetch, group, standing)

    def _joined(self, user: str, fetch: int, group: list[tuple], standing: dict) -> Iterator[tuple]:
        """Make one session of the standing sessions and new orders of ``group``."""
        start, end = min(s for s, _, _ in group), max(e for _, e, _ in group)
        current_id, first_fetch = session_id(user, start), fetch
        ids, quantity, has_quantity, old = set(), 0, False, []
        for s, e, run in group:
            if run is not None:
                known = [int(order[2]) for order in run if order[2] is not None]
                ids |= {order[1] for order in run if order[1] is not None}
                quantity, has_quantity = quantity + sum(known), has_quantity or len(known) > 0
                continue
            first, order_ids, total, has_total, withdrawn = standing.pop((s, e))
            ids |= order_ids
            quantity, has_quantity = quantity + total, has_quantity or has_total
            old += withdrawn
            if session_id(user, s) == current_id:
                first_fetch = first
            else:
                old.append((session_id(user, s), first, fetch))
        standing[start, end] = (first_fetch, ids, quantity, has_quantity, old)
        totals = (current_id, len(ids), quantity if has_quantity else None)
        yield (user, current_id, first_fetch, None, *totals)
        for old_id, first, withdrawn in old:
            yield (user, old_id, first, withdrawn, *totals)


def read_arrivals_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(schemas.ORDER_ARRIVAL).parquet(folder)


def session_revisions(arrivals: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Changes to the published sessions (``REVISIONS``), for a sink in update mode.

    ``arrivals`` has to stream in the order of ``fetch_no``.  A session starts at a
    user's first order and at every one ``gap_minutes`` or more after the previous; it is
    published by the fetch that brings it about, and withdrawn by one that joins it to another or moves
    its start.  The latest row of a session holds where its orders are now and that
    session's totals.  Orders without a user give no row.  As any order may still come late, sessions stay in the state.
    """
    orders = arrivals.where(F.col("user_id").isNotNull()).select(
        user_group(), "user_id", F.unix_micros("event_time").alias("time_us"), "fetch_no", "order_id", "quantity"
    )
    return orders.groupBy("user_group").transformWithStateInPandas(
        SessionRevisions(gap_minutes * 60_000_000), outputStructType=REVISIONS, outputMode="Update", timeMode="None"
    )
