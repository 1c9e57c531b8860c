"""Exact nearest vectors by inner product, found in metric trees.

A tree has three levels.  At the top, every row belongs to the region of its
nearest routing vector.  A region's rows lie in pages, each around a routing vector
of its own with a covering radius, and every entry stores its distance to
that vector.  A query visits regions and pages in the order of the best score
that they can hold.  By the triangle inequality the stored distances tell which pages and
entries can't reach the scores found so far, and these are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm import vector_cells
from emberlake.llm.vector_cells import LIMIT, integer_vectors, matrix, products, search
from emberlake.tables import read_table

#: Entries of one page.
PAGE = 512
#: Rows that serve as routing vectors of regions at most, and give queries a first bound.
#: The trees hold every row, whatever these are.
ROUTES = 1024
#: Relative room for rounding in bounds; scores themselves are exact.
SLACK = 1e-9


def _squares(rows: np.ndarray) -> np.ndarray:
    exact = rows.astype(np.float64)
    return np.einsum("ij,ij->i", exact, exact)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    squares = _squares(a)[:, None] + _squares(b)[None, :] - 2 * (a.astype(np.float64) @ b.astype(np.float64).T)
    return np.sqrt(np.maximum(squares, 0))


def best_possible(away: np.ndarray, near: np.ndarray, far: np.ndarray, query_square: np.ndarray, square: np.ndarray) -> np.ndarray:
    """Greatest score of a query with any vector whose distance to a routing vector is ``near`` to ``far``.

    ``away`` is the query's own distance to the routing vector and ``square`` the
    greatest square of those vectors' lengths.
    """
    total = query_square + square
    gap = np.maximum(np.maximum(away - far, near - away) - SLACK * np.sqrt(total), 0)
    return (total - gap * gap) / 2 + SLACK * total + 1


class MetricPages:
    """The pages of one block of rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        routes = rows[:: PAGE]
        nearest = np.empty(len(rows), dtype=np.int64)
        away = np.empty(len(rows))
        for start in range(0, len(rows), 4096):
            part = distances(rows[start : start + 4096], routes)
            nearest[start : start + 4096] = part.argmin(1)
            away[start : start + 4096] = part.min(1)
        order = np.lexsort((away, nearest))
        self.ids, self.rows, self.away = ids[order], rows[order], away[order]
        first = np.searchsorted(nearest[order], nearest[order])  # where the entries of the same routing vector begin
        self.starts = np.flatnonzero((np.arange(len(rows)) - first) % PAGE == 0)
        self.ends = np.append(self.starts[1:], len(rows))
        self.routes = routes[nearest[order][self.starts]]
        self.near, self.far = self.away[self.starts], self.away[self.ends - 1]
        self.square = float(_squares(rows).max())

    def top(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of each query's ``k`` best rows that score ``least`` or more, row by row; id -1 where there is none."""
        scores = np.full((len(queries), k), -LIMIT, dtype=np.int64)
        found = np.full((len(queries), k), -1, dtype=np.int64)
        squares, away = _squares(queries), distances(queries, self.routes)
        possible = best_possible(away, self.near, self.far, squares[:, None], self.square)
        order, least = np.argsort(-possible, axis=1), least.copy()
        start, width = 0, 1
        while start < len(self.starts):  # each round opens twice as many of the next best pages
            pages = order[:, start : start + width]
            query, place = np.nonzero(np.take_along_axis(possible, pages, 1) >= least[:, None])
            if not len(query):
                break
            page = pages[query, place]
            by_page = np.argsort(page, kind="stable")
            cuts = np.flatnonzero(np.diff(page[by_page])) + 1
            for some in np.split(by_page, cuts):
                self._visit(page[some[0]], query[some], ids, queries, squares, away, least, scores, found)
            start, width = start + width, width * 2
        return found, scores

    def _visit(self, page, query, ids, queries, squares, away, least, scores, found) -> None:
        start, end = self.starts[page], self.ends[page]
        # Distances to the routing vector that leave a query's least score possible.
        room = np.sqrt(np.maximum((squares[query] + self.square) * (1 + SLACK) + 2 - 2.0 * least[query], 0)) * (1 + SLACK) + 1
        own = away[query, page]
        low = start + np.searchsorted(self.away[start:end], (own - room).min())
        high = start + np.searchsorted(self.away[start:end], (own + room).max(), side="right")
        if low >= high:
            return
        score = products(queries[query], self.rows[low:high])
        good = (score >= least[query][:, None]) & (self.ids[low:high][None, :] != ids[query][:, None])
        hit = np.flatnonzero(good.any(1))
        if not len(hit):
            return
        query = query[hit]
        all_scores = np.concatenate([scores[query], np.where(good[hit], score[hit], -LIMIT).astype(np.int64)], axis=1)
        all_ids = np.concatenate([found[query], np.where(good[hit], self.ids[low:high][None, :], -1)], axis=1)
        best = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
        scores[query] = np.take_along_axis(all_scores, best, 1)
        found[query] = np.take_along_axis(all_ids, best, 1)
        least[query] = np.maximum(least[query], scores[query, -1])


def _regions(routes: np.ndarray, size: int) -> Callable:
    """Adds the region of each row and the distance to its routing vector."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch, size)
            away = distances(rows, routes)
            columns = {name: batch.column(name) for name in ("vec_id", "label", "vector")}
            yield pa.record_batch({"group": pa.array(away.argmin(1)), "away": pa.array(away.min(1)), "square": pa.array(_squares(rows)), **columns})

    return placed


def _visits(sample: list, routes: np.ndarray, rings: np.ndarray, size: int, k: int) -> Callable:
    """Sends each query to the regions that can hold one of its best scores."""
    sample_ids = np.array([r["vec_id"] for r in sample])
    sample_rows = np.array([r["vector"] for r in sample], dtype=np.int64).reshape(len(sample), size)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, queries = batch.column("vec_id").to_numpy(), matrix(batch, size)
            seen = np.where(ids[:, None] == sample_ids[None, :], -LIMIT, products(queries, sample_rows)).astype(np.int64)
            # The k-th best score among the sample is reached for sure.
            least = np.sort(seen, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), -LIMIT)
            possible = best_possible(distances(queries, routes), *rings[:2], _squares(queries)[:, None], rings[2])
            query, region = np.nonzero(possible >= least[:, None])
            columns = {name: batch.column(name).take(pa.array(query)) for name in ("vec_id", "label", "vector")}
            wanted = pa.ListArray.from_arrays(np.arange(len(query) + 1, dtype=np.int32), pa.array(least[query]))
            yield pa.record_batch({"group": pa.array(region), **columns, "wanted": wanted})

    return sent


def nearest_vectors(embeddings: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the greatest inner product for each query.

    Queries are the rows whose id is divisible by ``every``; each is compared
    with all rows but itself.  Components count as ``floor(scale * x)``, and
    scores are exact.  Ties go to the smaller id.  A query has fewer rows if there are
    fewer others.  ``vector_cells.integer_vectors`` tells which rows take no part and
    how repeated ids and vectors of different lengths count.  Other columns
    are ignored.
    """
    rows, n, size = integer_vectors(embeddings.withColumn("label", F.lit(None).cast("long")), scale)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTES).collect()
    n_regions = min(len(sample), -(-n // vector_cells.block_rows(size)))
    routes = np.array([r["vector"] for r in sample[:n_regions]], dtype=np.int64).reshape(n_regions, size)
    answers = "query_id long, vec_id long, score long"
    if not n_regions:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    columns = "vec_id long, label long, vector array<long>"
    placed = rows.mapInArrow(_regions(routes, size), f"group long, away double, square double, {columns}")
    rings = np.array([[np.inf] * n_regions, [-np.inf] * n_regions, [0.0] * n_regions])
    for ring in placed.groupBy("group").agg(F.min("away"), F.max("away"), F.max("square")).collect():  # one per region
        rings[:, ring[0]] = ring[1:]
    queries = rows.where(F.col("vec_id") % every == 0)
    visits = queries.mapInArrow(_visits(sample, routes, rings, size, k), f"group long, {columns}, wanted array<long>")

    def build(block: pa.RecordBatch) -> Callable:
        pages = MetricPages(block.column("vec_id").to_numpy(), matrix(block, size))

        def answer(part: pa.RecordBatch) -> pa.RecordBatch:
            ids, least = part.column("vec_id").to_numpy(), part.column("wanted").flatten().to_numpy()
            found, scores = pages.top(ids, matrix(part, size), least, k)
            query, place = np.nonzero(scores > -LIMIT)
            return pa.record_batch(
                {"query_id": pa.array(ids[query]), "vec_id": pa.array(found[query, place]), "score": pa.array(scores[query, place])}
            )

        return answer

    found = search(placed, visits, size, build, answers)
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
