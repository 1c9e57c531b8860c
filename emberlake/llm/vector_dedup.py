"""Near-duplicate embeddings by sorted projection passes.

Each pass describes every vector by a few random hashes, each the random direction to
which it points most, and sorts the vectors of a label by the hashes as one
number.  Similar vectors agree on the leading hashes and come to lie close
together, so each is compared with a bounded window of neighbours only.  Other
directions give the next pass another chance, and larger labels get more passes.

The passes deal out small copies of the vectors: their difference from the label's
mean, in one byte a component.  Their rounding errors are known, so no pair
within the window is missed for them.  The pairs of all passes are united to
candidate groups, within which all pairs are then compared in full precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed
from emberlake.llm.components import components, matrix_cells, whole_groups
from emberlake.tables import read_table

#: Cosine from which two vectors are linked.
THRESHOLD = 0.98
#: Neighbours in sorted order that a vector is compared with in each pass.
WINDOW = 2048
#: Hashes of one pass, and random directions that each chooses from.
HASHES = 4
DIRECTIONS = 64
#: Vectors whose windows are compared at once.
STEP = 512
#: Vectors of one block of a group's pair matrix.
BLOCK_ROWS = 1024


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares can't overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def connected_rows(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix reaches."""
    label = np.arange(len(linked))
    while True:
        nearest = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1, initial=len(label)))
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest


def linked_rows(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first of ``n`` rows that each row reaches by the links ``a - b``."""
    label = np.arange(n)
    while True:
        nearest = label.copy()
        np.minimum.at(nearest, a, label[b])
        np.minimum.at(nearest, b, label[a])
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest


def passes_for(vectors: Column, window: int) -> Column:
    """Passes that find 99% of the pairs at the threshold in a label of so many vectors.

    One pass compares all of a label that fits the window.  Beyond it, the need grows
    with the fifth root of the size, as measured where vectors have a typical cosine of 0.9.
    """
    return F.when(vectors <= window, 1).otherwise(F.ceil(5 * F.pow(vectors / window, F.lit(0.2)))).cast("int")


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (label, size), rows in batch.groupby(["label", "size"]):
            yield pd.DataFrame({"label": label, "size": size, "place": np.arange(size), "total": unit_rows(rows["vector"]).sum(0), "n": len(rows)})


def label_centres(nodes: DataFrame) -> DataFrame:
    """``label, size, vectors, centre``: the number and the mean of a label's unit vectors."""
    sums = nodes.select("label", "size", "vector").mapInPandas(_sums, "label long, size int, place int, total double, n long")
    means = sums.groupBy("label", "size", "place").agg(F.sum("n").alias("vectors"), (F.sum("total") / F.sum("n")).alias("mean"))
    return means.groupBy("label", "size").agg(
        F.max("vectors").alias("vectors"), F.transform(F.array_sort(F.collect_list(F.struct("place", "mean"))), lambda x: x["mean"]).alias("centre")
    )


def _shrunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(["label", "size"]):
            rest = unit_rows(rows["vector"]) - np.array(rows["centre"].iloc[0])
            scale = np.maximum(np.abs(rest).max(1), 1e-30) / 127
            small = np.rint(rest / scale[:, None]).astype(np.int8)
            error = np.linalg.norm(rest - small * scale[:, None], axis=1)
            yield rows[["label", "size", "node", "passes"]].assign(small=[r.tobytes() for r in small], scale=scale, error=error)


def _restored(rows: pd.DataFrame) -> np.ndarray:
    small = np.frombuffer(b"".join(rows["small"]), dtype=np.int8).reshape(len(rows), -1)
    return small * rows["scale"].to_numpy(dtype=np.float32)[:, None]


def _hashed(seed: int):
    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, passes), rows in batch.groupby(["size", "passes"]):
                vectors = _restored(rows)
                for turn in range(passes):
                    rng = np.random.default_rng([seed, turn, size])
                    code = np.zeros(len(rows), dtype=np.int64)
                    for _ in range(HASHES):
                        along = vectors @ rng.standard_normal((size, DIRECTIONS), dtype=np.float32)
                        best = np.abs(along).argmax(1)
                        code = (code * DIRECTIONS + best) * 2 + (along[np.arange(len(rows)), best] > 0)
                    yield rows.drop(columns="passes").assign(turn=turn, code=code)

    return codes


def _windows(threshold: float, window: int):
    keys = ["turn", "label", "size"]
    apart = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-3  # of unit vectors at the threshold, and for sums in single precision

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = pd.concat([tail, batch.assign(new=True)])
            for _, same in rows.groupby(keys, sort=False):
                vectors, node, error = _restored(same), same["node"].to_numpy(), same["error"].to_numpy()
                half_square = np.einsum("ij,ij->i", vectors, vectors) / 2
                for start in range(int((~same["new"]).sum()), len(same), STEP):
                    first = max(0, start - window)
                    here, near = slice(start, start + STEP), slice(first, start + STEP)
                    furthest = apart + error[here].max() + error[near].max()
                    product = vectors[here] @ vectors[near].T
                    product -= half_square[near]
                    a, b = np.nonzero(product >= half_square[here, None] - np.float32(furthest**2 / 2))
                    label = linked_rows(len(node[near]), a + start - first, b)
                    moved = label != np.arange(len(label))
                    yield pd.DataFrame({"a": node[near][moved], "b": node[near][label[moved]]})
            tail = rows.iloc[-window:].assign(new=False)

    return compared


def _counted(threshold: float):
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in whole_groups(batches, ["cluster", "i", "j"]):
            units, copies, node = unit_rows(cell["vector"]), cell["copies"].to_numpy(), cell["node"].to_numpy()
            linked = units @ units.T >= threshold
            block = cell["block"].to_numpy()
            if cell["i"].iloc[0] != cell["j"].iloc[0]:
                linked &= block[:, None] != block[None, :]  # pairs within a block have a cell of their own
            np.fill_diagonal(linked, False)
            yield pd.DataFrame({"node": node, "n": linked @ copies, "reached": node[connected_rows(linked)]})

    return counts


def near_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    window: int = WINDOW,
    seed: int = 7,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per vector.

    Vectors with the same label are linked if their cosine reaches the
    threshold.  Links within a found group are all counted; a pair that no pass
    brings together, directly or through others, is missed, which can only
    happen in labels larger than the window.  Rows with a null
    id or label, or a vector that is null, empty, zero or not finite, are
    linked with nothing and kept.  Vectors of different lengths aren't
    compared.  Other columns are ignored.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(usable, F.xxhash64("label")).alias("label"),
        F.when(usable, vector).alias("vector"),
        F.when(usable, F.unhex(F.sha2(F.array_join(vector, ","), 256))).alias("digest"),  # stands for the vector in joins
    )
    same = ["label", "digest"]
    nodes = checkpointed(
        rows.where("vector is not null").groupBy(*same)
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
    )
    centres = label_centres(nodes).select("label", "size", "centre", passes_for(F.col("vectors"), window).alias("passes"))
    small = checkpointed(
        nodes.join(checkpointed(centres), ["label", "size"]).select("label", "size", "node", "passes", "vector", "centre")
        .mapInPandas(_shrunk, "label long, size int, node long, passes int, small binary, scale float, error float")
    )
    order = ["turn", "label", "size", "code", "node"]
    hashed = small.mapInPandas(_hashed(seed), "turn int, label long, size int, code long, node long, small binary, scale float, error float")
    pairs = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_windows(threshold, window), "a long, b long")
    cells = matrix_cells(components(pairs), BLOCK_ROWS).join(nodes.select("node", "vector", "copies"), "node")
    partial = checkpointed(
        cells.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
        .mapInPandas(_counted(threshold), "node long, n long, reached long")
    )
    groups = components(partial.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    links = partial.groupBy("node").agg(F.sum("n").alias("n"))
    judged = (
        nodes.join(links, "node", "left").join(groups, "node", "left")
        .select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    )
    return rows.select("vec_id", *same).join(judged, same, "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it is in."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
