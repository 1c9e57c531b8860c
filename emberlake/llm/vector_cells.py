"""Whole-number vectors, and searches of many queries among many of them in blocks.

The rows and the queries of a group are dealt to blocks of bounded size, and
every block of rows meets every block of queries in a cell of its own.  So a cell
fits into one task's memory however large its group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed

#: Numbers in the vectors of one block of rows.
BLOCK_NUMBERS = 2**21
#: Queries that meet one copy of a block; they pass through it and aren't held.
BLOCK_QUERIES = 2**17
#: Products of two vectors stay below this, as do the squares of their lengths.
LIMIT = 2**62
KEY = ["group", "block", "part"]


def integer_vectors(embeddings: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """``group, vec_id, label, vector``, how many rows there are, and the length of all vectors.

    All rows are in group 0.  Every component becomes ``floor(scale * x)``.  Left out are rows without an
    id, with a null vector, with a component that is null or not finite, and
    with numbers so large that products might not fit 64 bits.  Shorter vectors
    are filled up with zeros.  Of rows that share an id, the one with the least
    label and vector counts.
    """
    exact = F.col("embedding").cast("array<double>")
    finite = F.forall(exact, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & exact.isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(exact, lambda x: F.floor(x * scale)).alias("vector"),
    )
    one = rows.where(square < float(LIMIT)).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = checkpointed(one.select(F.lit(0).cast("long").alias("group"), "vec_id", "row.*"))
    n, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    return rows.withColumn("vector", filled), n, size


def block_rows(size: int) -> int:
    """Vectors of length ``size`` that one block holds."""
    return max(1, BLOCK_NUMBERS // max(1, size))


def matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two whole-number matrices, without rounding."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a.astype(np.int64) @ b.astype(np.int64).T


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """The parts of a sorted batch that belong to one cell, rows and queries apart."""
    keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in [*KEY, "asks"]])
    starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)])) if batch.num_rows else []
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(keys[:3, start]), bool(keys[3, start]), batch.slice(start, end - start)


def search(rows: DataFrame, queries: DataFrame, size: int, build: Callable, schema: str) -> DataFrame:
    """What an index over the rows of each cell answers to the queries of its group.

    ``rows`` and ``queries`` have ``group, vec_id, label, vector``; queries
    also have ``wanted``, whole numbers for the index.  ``build(rows)`` gets the
    rows of one cell and returns a function that turns queries into answers.
    """

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, answer = None, [], None
        for batch in batches:
            for key, asks, part in _runs(batch):
                if key != cell:
                    cell, held, answer = key, [], None
                if not asks:
                    held.append(part)
                elif held:
                    if answer is None:
                        answer = build(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                    yield answer(part)

    def blocks(frame: DataFrame, most: int) -> DataFrame:
        return frame.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("n"))

    def dealt(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    sizes = blocks(rows, block_rows(size)).withColumnRenamed("n", "n_blocks").join(
        blocks(queries, BLOCK_QUERIES).withColumnRenamed("n", "n_parts"), "group"
    )
    columns = [*KEY, "asks", "vec_id", "label", "vector", "wanted"]
    of_rows = rows.join(sizes, "group").withColumn("block", dealt("n_blocks")).withColumn("part", each("n_parts"))
    of_queries = queries.join(sizes, "group").withColumn("part", dealt("n_parts")).withColumn("block", each("n_blocks"))
    cells = (
        of_rows.withColumn("asks", F.lit(False)).withColumn("wanted", F.lit(None).cast("array<long>")).select(columns)
        .union(of_queries.withColumn("asks", F.lit(True)).select(columns))
    )
    return cells.repartition(*KEY).sortWithinPartitions(*KEY, "asks").mapInArrow(answered, schema)
