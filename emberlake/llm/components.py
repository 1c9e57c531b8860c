"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the smallest node it reaches.

    Each round, every node moves to its smallest neighbour and the edges are
    redrawn between the places moved to; links within one place vanish.  At
    least every node that has a smaller neighbour disappears in a round, so
    the graph shrinks quickly whatever its shape, and a node with very many
    links is only ever an aggregate of them.
    """
    left = checkpointed(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    labels = None
    while True:
        both = left.union(left.select("b", "a"))
        moves = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("node"), "to"))
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            labels = labels.join(moves.select(F.col("node").alias("component"), "to"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        left = (
            left.join(moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a < b")
            .distinct()
        )
        left, labels = checkpointed(left), checkpointed(labels)
        if left.isEmpty():
            return labels


def matrix_cells(clusters: DataFrame, block_rows: int, block_weight: int | None = None) -> DataFrame:
    """``node, cluster, block, i, j``: the cells of each cluster's pair matrix that a node takes part in.

    A cluster's nodes are dealt to blocks of about ``block_rows``; cell (i, j),
    i <= j, holds two blocks, so the size of a cell doesn't depend on its cluster.
    With ``block_weight``, the ``weight`` of a block's nodes is about that at most too.
    """
    n_blocks = F.count(F.lit(1)) / block_rows
    if block_weight is not None:
        n_blocks = F.greatest(n_blocks, F.sum("weight") / block_weight)
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.ceil(n_blocks).cast("int").alias("n_blocks"))
    return (
        clusters.join(sizes, F.col("component") == F.col("cluster"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("node", "cluster", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows that arrive sorted by ``keys``, each complete."""
    open_parts: list[pd.DataFrame] = []
    current = None
    for batch in batches:
        for key, rows in batch.groupby(keys, sort=False):
            if key != current and open_parts:
                yield pd.concat(open_parts)
                open_parts = []
            current = key
            open_parts.append(rows)
    if open_parts:
        yield pd.concat(open_parts)
