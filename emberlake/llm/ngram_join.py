"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the sparse document by n-gram
matrix with its transpose.  Only few of its entries reach the threshold, and
bounds derived from the set sizes tell where they can be:

1. Two sets of similar size that reach the threshold differ in a bounded number
   of n-grams.  With the n-grams dealt to more column blocks than that, such
   sets agree on at least one whole block.  Documents that agree on no block
   with another are done, and so are those whose small sketches differ too much
   from all that they agree with.
2. The others fall into small clusters.  Within each, the product is formed
   block by block, overlaps add up over the columns, and pairs below the
   overlap that their sizes demand are discarded.

Copies count once: sets are compared, not documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed
from emberlake.llm.components import components, matrix_cells, whole_groups
from emberlake.llm.hashing import mixed, shingle_sets
from emberlake.llm.vector_dedup import connected_rows
from emberlake.tables import read_table

#: Rows of one block of a cluster's matrix, shingles in it, and columns multiplied at a time.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1_000_000
BLOCK_COLUMNS = 4096
#: From so many column blocks on, blocks without n-grams don't count as agreement.
#: Such sets get some blocks more than linked ones can differ in, so that these agree on
#: several, which can't all be empty.
FULL_BLOCKS, SPARE_BLOCKS = 8, 6
#: Ranges of a set's sketch, and the chance that two sets at the threshold are taken for unlike ones.
#: Even among as many pairs as a trillion, none is lost.
SKETCH, CHANCE = 64, 1e-15
#: Signatures that a task gathers before it combines the equal ones.
SIGNATURES_AT_ONCE = 1_000_000


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Smallest size of each class; sets that can be linked are in one class or in neighbours."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * 100 // percent)))
    return np.array(lows)


def _blocks(lows: np.ndarray, percent: int) -> np.ndarray:
    """Column blocks for each size class: at least one more than linked sets can differ in."""
    least = 2 * (lows[1:] - 1) * (100 - percent) // (100 + percent) + 1
    return np.where(least >= FULL_BLOCKS, least + SPARE_BLOCKS, least)


def set_marks(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint for each whole set, whatever its order; the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes)


def signatures(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each set's column blocks, and the set each belongs to.

    A set takes part in its own size class and, as a smaller partner, in the
    next.  Classes of one block are left out: their sets link only if equal.
    """
    sizes = np.diff(bounds)
    lows = size_classes(int(sizes.max(initial=1)) * 100 // percent + 2, percent)
    n_blocks = _blocks(lows, percent)
    set_of = np.repeat(np.arange(len(sizes)), sizes)
    level = np.searchsorted(lows, sizes, side="right") - 1
    marks, owners = [], []
    for own_level in (level, level + 1):
        count = np.where((sizes > 0) & (n_blocks[own_level] > 1), n_blocks[own_level], 0)
        first = np.cumsum(count) - count
        inside = count[set_of] > 0
        values, of = shingles[inside], set_of[inside]
        # Blocks are equal ranges of the fingerprints, so a sorted set meets them in order.
        width = np.uint64(2**64 - 1) // count[of].astype(np.uint64) + np.uint64(1)
        n_in = np.bincount(first[of] + (values // width).astype(np.int64), minlength=int(count.sum()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values), dtype=np.uint64)])
        ends = np.cumsum(n_in)
        owner = np.repeat(np.arange(len(sizes)), count)
        block = np.arange(len(owner)) - first[owner]
        place = own_level[owner].astype(np.uint64) << np.uint64(32) | block.astype(np.uint64)
        used = (n_in > 0) | (count[owner] < FULL_BLOCKS)
        marks.append(mixed(sums[ends] - sums[ends - n_in] + mixed(place))[used])
        owners.append(owner[used])
    return np.concatenate(marks), np.concatenate(owners)


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """One byte of the smallest fingerprint in each of some equal ranges; 0 where a range is empty."""
    n = len(bounds) - 1
    slot = np.repeat(np.arange(n), np.diff(bounds)) * SKETCH + (shingles >> np.uint64(58)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    table = np.zeros(n * SKETCH, dtype=np.uint8)
    table[slot[first]] = (shingles[first] & np.uint64(255)).astype(np.uint8) | 1
    return [row.tobytes() for row in table.reshape(n, SKETCH)]


def _table(drawn: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(drawn), dtype=np.uint8).reshape(len(drawn), SKETCH)


@lru_cache
def _least_equal(percent: int) -> np.ndarray:
    """For each number of filled ranges, how many have to be equal: fewer happen by ``CHANCE`` only, at the threshold."""
    share, least = percent / 100, []
    for filled in range(SKETCH + 1):
        chance, equal = 0.0, 0
        while equal <= filled:
            chance += comb(filled, equal) * share**equal * (1 - share) ** (filled - equal)
            if chance > CHANCE:
                break
            equal += 1
        least.append(equal)
    return np.array(least)


def _enough(filled: np.ndarray, equal: np.ndarray, percent: int) -> np.ndarray:
    """Whether the number of equal ranges leaves the threshold possible."""
    return equal >= _least_equal(percent)[filled]


def _may_link(a: pd.Series, b: pd.Series, percent: int) -> pd.Series:
    """``_enough`` for each pair of sketches."""
    one, other = _table(a), _table(b)
    return pd.Series(_enough(((one | other) > 0).sum(1), ((one == other) & (one > 0)).sum(1), percent))


def possible_links(drawn: pd.Series, percent: int) -> np.ndarray:
    """``_enough`` for all pairs of some sketches, as a matrix."""
    table = _table(drawn)
    filled = np.zeros((len(table), len(table)), dtype=np.uint8)
    equal = np.zeros_like(filled)
    for column in table.T:
        filled += (column[:, None] | column[None, :]) > 0
        equal += (column[:, None] == column[None, :]) & (column > 0)
    enough = np.array([_enough(np.int64(n), np.arange(SKETCH + 1), percent) for n in range(SKETCH + 1)])
    return enough[filled, equal]


def links_in(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the rows of one block of the product as all of its links would.

    ``percent`` bounds the similarity from below.  Each row is linked to the
    first row that it reaches.
    """
    sizes = np.diff(bounds)
    _, column, spread = np.unique(shingles, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # A set that shares less than the threshold's part of itself has no link.
    shared = np.bincount(row, spread[column] > 1, minlength=len(sizes))
    open_rows = np.flatnonzero((100 * shared >= percent * sizes) & (sizes > 0))
    if len(open_rows) < 2:
        return open_rows[:0], open_rows[:0]
    position = np.full(len(sizes), -1)
    position[open_rows] = np.arange(len(open_rows))
    used = (position[row] >= 0) & (spread[column] > 1)
    row, column = position[row[used]], np.unique(column[used], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(open_rows), len(open_rows)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        part = np.zeros((len(open_rows), min(BLOCK_COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    total = sizes[open_rows][:, None] + sizes[open_rows][None, :]
    linked = overlap.astype(np.int64) * (100 + percent) >= percent * total  # exact for very long texts too
    np.fill_diagonal(linked, True)
    label = np.arange(len(open_rows))
    while True:
        nearest = np.where(linked, label[None, :], len(label)).min(1)
        nearest = nearest[nearest]
        if (nearest == label).all():
            break
        label = nearest
    moved = np.flatnonzero(label != np.arange(len(label)))
    return open_rows[moved], open_rows[label[moved]]


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]


def _text_groups(texts: list[bytes]) -> Iterator[slice]:
    """Slices of the list with a bounded number of bytes each, or one text."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > 4_000_000:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def shingle_counts(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, mark, sketch`` per document; equal sets have equal marks, empty sets none."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _encoded(batch["text"])
            for part in _text_groups(texts):
                shingles, bounds = shingle_sets(texts[part], width)
                sizes = np.diff(bounds)
                mark = pd.array(set_marks(shingles, bounds).view(np.int64), dtype="Int64")
                mark[sizes == 0] = pd.NA
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].astype("Int64"),
                        "n_shingles": sizes,
                        "mark": mark,
                        "sketch": sketches(shingles, bounds),
                    }
                )

    return documents.mapInPandas(counted, "doc_id long, n_shingles long, mark long, sketch binary")


def _combined(mark: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """Each signature once for each set that has it."""
    order = np.lexsort((mark, node))  # equal sets side by side compress well in the shuffle
    mark, node = mark[order], node[order]
    use = np.concatenate([[True], (mark[1:] != mark[:-1]) | (node[1:] != node[:-1])])
    return pa.record_batch({"signature": pa.array(mark[use].view(np.int64)), "node": pa.array(node[use].view(np.int64))})


def candidate_links(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature, a, b``: sets that agree on a whole column block, each beside the first of them, by their marks."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        marks, nodes, held = [], [], 0
        for batch in batches:
            texts = _encoded(batch.column("text").to_pandas())
            for part in _text_groups(texts):
                shingles, bounds = shingle_sets(texts[part], width)
                mark, owner = signatures(shingles, bounds, percent)
                marks.append(mark)
                nodes.append(set_marks(shingles, bounds)[owner])
                held += len(mark)
                if held >= SIGNATURES_AT_ONCE:
                    yield _combined(np.concatenate(marks), np.concatenate(nodes))
                    marks, nodes, held = [], [], 0
        if held:
            yield _combined(np.concatenate(marks), np.concatenate(nodes))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before, leader = None, None, 0
        for batch in batches:
            mark, node = batch.column("signature").to_numpy(), batch.column("node").to_numpy()
            if not len(mark):
                continue
            first = np.concatenate([[mark[0] != last], mark[1:] != mark[:-1]])
            again = ~first & np.concatenate([[node[0] == before], node[1:] == node[:-1]])
            at = np.maximum.accumulate(np.where(first, np.arange(len(mark)), -1))
            leaders = np.where(at >= 0, node[at], leader)
            last, before, leader = mark[-1], node[-1], leaders[-1]
            use = ~first & ~again
            yield pa.record_batch({"signature": pa.array(mark[use]), "a": pa.array(leaders[use]), "b": pa.array(node[use])})

    rows = documents.select("text").mapInArrow(signed, "signature long, node long")
    return rows.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(met, "signature long, a long, b long")


def possible_pairs(agreeing: DataFrame, drawn: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect all sets of one signature whose sketches leave the threshold possible.

    Where every set is like the first, these pairs are enough.  Otherwise two
    sets may be like each other but not like the first, so all pairs of the
    signature are tested.  Signatures of the same sets are tested once.
    """

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        return _may_link(a, b, percent)

    tested = checkpointed(
        agreeing.select("a", "b").distinct()
        .join(drawn.select(F.col("mark").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(drawn.select(F.col("mark").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .select("a", "b", possible("sketch_a", "sketch_b").alias("alike"))
    )
    mixed_groups = (
        agreeing.join(tested, ["a", "b"])
        .groupBy("signature")
        .agg(F.min("a").alias("a"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("b")).alias("others"), F.every("alike").alias("alike"))
        .where("n > 1 and not alike")
        .groupBy("a", "n", "others")
        .agg(F.min("signature").alias("signature"))
    )
    members = checkpointed(
        agreeing.join(mixed_groups.select("signature"), "signature").select("signature", F.col("b").alias("node"))
        .union(mixed_groups.select("signature", "a"))
        .select("node", F.col("signature").alias("component"))
    )
    cells = matrix_cells(members, BLOCK_ROWS).join(drawn, F.col("node") == F.col("mark")).select("cluster", "i", "j", "node", "sketch")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["cluster", "i", "j"]):
            node, label = group["node"].to_numpy(), connected_rows(possible_links(group["sketch"], percent))
            moved = label != np.arange(len(label))
            yield pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    found = cells.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInPandas(compared, "a long, b long")
    return tested.where("alike").select("a", "b").union(found)


def similar_sets(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of the linked sets, by their marks."""
    drawn = sets.where("mark is not null").groupBy("mark").agg(F.first("sketch").alias("sketch"))
    agreeing = checkpointed(candidate_links(documents, width, percent))
    clusters = components(possible_pairs(agreeing, drawn, percent))
    smallest = sets.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("weight"))
    weighed = clusters.join(smallest, F.col("node") == F.col("mark")).select("node", "component", "weight")
    cells = matrix_cells(weighed, BLOCK_ROWS, BLOCK_SHINGLES).join(smallest, F.col("node") == F.col("mark")).select("id", "cluster", "i", "j")

    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["cluster", "i", "j"]):
            shingles, bounds = shingle_sets(_encoded(group["text"]), width)
            mark = set_marks(shingles, bounds).view(np.int64)
            a, b = links_in(shingles, bounds, percent)
            yield pd.DataFrame({"a": mark[a], "b": mark[b]})

    texts = documents.select("doc_id", "text").join(cells, F.col("doc_id").eqNullSafe(F.col("id"))).select("cluster", "i", "j", "text")
    links = texts.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInPandas(multiplied, "a long, b long")
    return components(links)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` or more are linked; a component is named by its smallest id.
    White space separates words, and A-Z are lower-cased.  Null and blank texts
    have no shingles and stay alone, under their own id.  Repeated rows and
    copies are in one component.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = checkpointed(shingle_counts(documents, width))
    joined = similar_sets(documents, sets, width, percent)
    smallest = sets.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("id"))
    placed = smallest.join(joined, F.col("mark") == F.col("node"), "left").select(
        "mark", "id", F.coalesce("component", "mark").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    found = placed.join(names, "component").select("mark", "component_id")
    return sets.join(found, "mark", "left").select(
        "doc_id", "n_shingles", F.when(F.col("mark").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: the smallest id of each component stays."""
    kept = near_duplicates(documents, width, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("id")).distinct()
    rows = documents.select(F.struct("*").alias("document"))
    return rows.join(kept, F.col("document.doc_id").eqNullSafe(F.col("id")), "left_semi").select("document.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
