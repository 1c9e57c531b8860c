"""Hard negatives for contrastive training, by threshold joins over partial indexes.

An anchor's positives are its best matches of the same label.  Its hard negatives
have another label and score within a window just below a positive.

Both are found by one join.  At a high threshold, most of a vector can't bring a
pair over it alone: trailing components whose length is below the threshold are
left out of the index.  Products with the indexed components add up to partial
scores, and the lengths of what is left out bound the rest.  Only pairs
that can still reach the threshold are computed in full.  The threshold is
lowered until an anchor's windows are full or have been covered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed
from emberlake.llm.vector_cells import LIMIT, integer_vectors, matrix, products, search

#: Thresholds in their order, as shares of the greatest score that lengths allow; after the last, all pairs count.
LEVELS = 0.9 * 0.7 ** np.arange(10)
#: Pairs whose partial scores are held at once, and pairs computed in full at once.
PAIRS, FULL_PAIRS = 2**21, 2**15
SLACK = 1e-9


def _tails(rows: np.ndarray) -> np.ndarray:
    """Length of what follows each place of each row; the first column is the whole length."""
    squares = np.cumsum(rows[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(rows), 1))], axis=1))


class PartialIndex:
    """One block of rows, indexed anew for each threshold."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.order = np.argsort(-np.abs(rows.astype(np.float64)).sum(0), kind="stable")  # large components first
        self.ids, self.labels, self.rows = ids, labels, rows[:, self.order]
        self.tails = _tails(self.rows)
        self.longest = float(self.tails[:, 0].max())

    def pairs(self, queries: np.ndarray, level: float | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query, row and score of all pairs at or above the level, slice by slice; some below it may be among them."""
        step = max(1, PAIRS // len(self.rows))
        if level is None:
            for start in range(0, len(queries), step):
                scores = products(queries[start : start + step], self.rows)
                query, row = np.indices(scores.shape).reshape(2, -1)
                yield query + start, row, scores.reshape(-1).astype(np.int64)
            return
        # Places of each row that the index holds; those after them are too short to reach the level alone.
        held = (self.tails >= level * self.longest).sum(1)
        indexed = np.where(np.arange(self.rows.shape[1])[None, :] < held[:, None], self.rows, 0).astype(np.float64)
        rest = self.tails[np.arange(len(held)), np.minimum(held, self.rows.shape[1])]
        for start in range(0, len(queries), step):
            part = queries[start : start + step]
            tails = _tails(part)
            room = tails[:, 0] * self.longest
            possible = part.astype(np.float64) @ indexed.T
            possible += tails[:, np.minimum(held, self.rows.shape[1])] * rest[None, :]
            query, row = np.nonzero(possible >= ((level - SLACK) * room - 1)[:, None])
            for at in range(0, len(query), FULL_PAIRS):
                q, r = query[at : at + FULL_PAIRS], row[at : at + FULL_PAIRS]
                yield q + start, r, np.einsum("ij,ij->i", part[q], self.rows[r])

    def fill(self, ids: np.ndarray, avoid: np.ndarray, queries: np.ndarray, windows: np.ndarray, need: int) -> Iterator[tuple]:
        """Query, window, row id and score of the ``need`` best rows in each window (``windows[query, i] = low, high``).

        Rows with the query's own id or the label it avoids don't count.
        """
        queries = queries[:, self.order]
        room = np.sqrt((queries.astype(np.float64) ** 2).sum(1)) * self.longest
        empty = windows[:, :, 0] > windows[:, :, 1]
        filled = empty.copy()
        for level in [*LEVELS, None]:
            least = np.full(len(queries), -float(LIMIT)) if level is None else level * room
            top = np.where(filled, -float(LIMIT), windows[:, :, 1]).max(1, initial=-float(LIMIT))
            todo = np.flatnonzero(~filled.all(1) & (least <= top))
            if not len(todo):
                continue
            best = [(np.zeros(0, np.int64),) * 4]
            for query, row, score in self.pairs(queries[todo], level):
                query = todo[query]
                fits = (score >= least[query]) & (self.ids[row] != ids[query]) & (self.labels[row] != avoid[query])
                query, row, score = query[fits], self.ids[row[fits]], score[fits]
                for w in range(windows.shape[1]):
                    low, high = windows[query, w].T
                    inside = (score >= low) & (score <= high) & ~filled[query, w]
                    best.append((query[inside], np.full(inside.sum(), w), row[inside], score[inside]))
                best = [_first(*map(np.concatenate, zip(*best)), need)]
            query, window, row, score = best[0]
            n = np.zeros(filled.shape, dtype=np.int64)
            np.add.at(n, (query, window), 1)
            now = np.zeros_like(filled)
            now[todo] = ~filled[todo] & ((n[todo] >= need) | (least[todo, None] <= windows[todo, :, 0]))
            done = now[query, window]
            yield query[done], window[done], row[done], score[done]
            filled |= now


def _first(query: np.ndarray, window: np.ndarray, row: np.ndarray, score: np.ndarray, need: int) -> tuple:
    """The ``need`` best rows of each query and window."""
    order = np.lexsort((row, -score, window, query))
    query, window, row, score = query[order], window[order], row[order], score[order]
    fresh = np.ones(len(query), dtype=bool)
    fresh[1:] = (query[1:] != query[:-1]) | (window[1:] != window[:-1])
    place = np.arange(len(query))
    keep = place - np.maximum.accumulate(np.where(fresh, place, 0)) < need
    return query[keep], window[keep], row[keep], score[keep]


def _in_windows(rows: DataFrame, queries: DataFrame, size: int, need: int, unlike: bool) -> DataFrame:
    """``query_id, slot, vec_id, score``: the ``need`` best rows in each window of each query."""

    def build(block: pa.RecordBatch) -> Callable:
        index = PartialIndex(block.column("vec_id").to_numpy(), block.column("label").to_numpy(), matrix(block, size))

        def answer(part: pa.RecordBatch) -> pa.RecordBatch:
            ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            wanted = part.column("wanted")
            n = wanted.value_lengths().to_numpy() // 2
            windows = np.full((len(ids), n.max(initial=0), 2), [1, 0])  # missing ones are empty
            windows[np.arange(windows.shape[1])[None, :] < n[:, None]] = wanted.flatten().to_numpy().reshape(-1, 2)
            # Searches of one label have rows of no other, so there is none to avoid.
            avoid = labels if unlike else np.full(len(ids), np.iinfo(np.int64).min)
            found = [(np.zeros(0, np.int64),) * 4, *index.fill(ids, avoid, matrix(part, size), windows, need)]
            query, window, row, score = map(np.concatenate, zip(*found))
            return pa.record_batch(
                {"query_id": pa.array(ids[query]), "slot": pa.array(window.astype(np.int32)), "vec_id": pa.array(row), "score": pa.array(score)}
            )

        return answer

    found = search(rows, queries, size, build, "query_id long, slot int, vec_id long, score long")
    first = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= need)


def hard_negatives(
    embeddings: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    every: int = 50,
    scale: int = 256,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id is divisible by ``every``.  An anchor's positives
    are its best other rows of the same label, and each positive has the best rows of other
    labels that score ``least_percent`` to ``most_percent`` of its own score.
    Scores are exact inner products of ``floor(scale * x)``; ties go to the smaller
    id.  With fewer rows in a window, there are fewer negatives or none.  Rows
    without a label take no part, nor do those that
    ``vector_cells.integer_vectors`` leaves out; it tells how repeated ids count.  Other columns are ignored.
    """
    rows, _, size = integer_vectors(embeddings.where(F.col("label").isNotNull()), scale)
    anchors = rows.where(F.col("vec_id") % every == 0)
    everything = F.array(F.lit(-LIMIT), F.lit(LIMIT))
    best = _in_windows(
        rows.withColumn("group", F.col("label")), anchors.select(F.col("label").alias("group"), "vec_id", "label", "vector", everything.alias("wanted")),
        size, positives, unlike=False,
    )
    # Which scores fit is decided in decimals, as products may pass 64 bits.
    share = "cast({0}(cast(score as decimal(20, 0)) * {1} / 100) as bigint)"
    best = checkpointed(
        best.select(
            F.col("query_id").alias("anchor_id"), (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.expr(share.format("ceil", least_percent)).alias("low"), F.expr(share.format("floor", most_percent)).alias("high"),
        )
    )
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("slot", "low", "high"))).alias("w"))
    wanted = F.flatten(F.transform("w", lambda w: F.array(w["low"], w["high"])))
    found = _in_windows(rows, anchors.join(windows, "vec_id").withColumn("wanted", wanted), size, negatives, unlike=True)
    return (
        found.withColumnRenamed("query_id", "anchor_id")
        .join(best, ["anchor_id", "slot"])
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
