"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of its source's words up to its end, divided
by the source's target; served in that order, all sources advance in
proportion to their targets, and cutting the order where the budget is spent
leaves each source at its target.  A source with a target above its own size is
queued again, behind its first round.

Running totals come in two levels: per slice of the shuffled order first, then
within a slice, so no task sees a whole source.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed, whole_text, word_count
from emberlake.tables import read_table

#: Weights dealt to the sources in the order of their names, again and again.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the input.
BUDGET = 1.5
#: How often one document may be used.
ROUNDS = 2
#: Slices of a source's shuffled order; raise it with the largest source's rows.
SLICES = 4096


def shared_targets(sizes: dict, weights: dict, budget: float, rounds: int = ROUNDS) -> dict:
    """Words for each source: ``budget`` by weight, at most ``rounds`` times its size.

    What a source cannot take is shared again by weight among the others.
    """
    targets = {}
    open_sources = {s for s in sizes if sizes[s] > 0}
    left = min(budget, float(rounds * sum(sizes.values())))
    while open_sources:
        whole = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / whole >= rounds * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / whole for s in open_sources}
            break
        targets |= {s: float(rounds * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def mix_plan(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    rounds: int = ROUNDS,
    slices: int = SLICES,
    seed: int = 17,
) -> DataFrame:
    """``doc_id, size, source_size, target, taken, finish_time`` per document.

    ``taken`` counts the words that the mix takes, repeats included; only the
    document at a source's cut is taken in part.  Sources are ordered by the
    code points of their names, null last as a source of its own.  Null and
    blank texts have size 0 and are never taken.  The order depends on the
    seed, id and text alone, so reruns agree; rows that repeat both share
    a place's words in any order.  Only one row per source reaches the driver.
    """
    rows = checkpointed(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            word_count(whole_text()).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
        ).withColumn("slice", F.pmod(F.shiftright("place", 32), F.lit(slices)).cast("int"))
    )
    slice_sizes = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = {r["source"]: r["n"] for r in slice_sizes.groupBy("source").agg(F.sum("slice_size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    by_name = dict(zip(names, cycle(weights)))
    targets = shared_targets(sizes, by_name, budget * sum(sizes.values()), rounds)
    table = documents.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in names], "source_name string, source_size long, target double"
    )

    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slice_sizes.select(
        F.col("source").alias("slice_source"),
        F.col("slice").alias("slice_no"),
        F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"),
    )
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        rows.withColumn("through", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_no")))
        .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("source_name")))
        .withColumn("end", F.col("slice_start") + F.col("through"))
    )
    taken = F.lit(0.0)
    for turn in range(rounds):  # the words of this round that end before the cut
        start = F.col("end") - F.col("size") + F.lit(turn) * F.col("source_size")
        taken = taken + F.greatest(F.lit(0.0), F.least(F.col("size").cast("double"), F.col("target") - start))
    return queued.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.round(taken).cast("long").alias("taken"),
        F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish_time"),
    )


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: documents in the order of their finish times, repeats as rows.

    Documents stay whole: the one at a source's cut stays if at least half of
    it lies before the cut.  Documents without words take no part in the mix.
    """
    plan = (
        mix_plan(documents, **options)
        .where("size > 0")
        .select(
            F.col("doc_id").alias("id"),
            F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("copies"),
            "finish_time",
            (F.col("source_size") / F.col("target")).alias("round_time"),
        )
        .where("copies > 0")
        .dropDuplicates(["id"])
    )
    served = plan.withColumn("turn", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "id", (F.col("finish_time") + (F.col("turn") - 1) * F.col("round_time")).alias("served_at")
    )
    return (
        documents.select(F.struct("*").alias("document"))
        .join(served, F.col("document.doc_id").eqNullSafe(F.col("id")))
        .repartitionByRange("served_at", "id")
        .sortWithinPartitions("served_at", "id")
        .select("document.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the training mix takes of every document, in the order of the mix."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.repartitionByRange("finish_time", "doc_id").sortWithinPartitions("finish_time", "doc_id")
