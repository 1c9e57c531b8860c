"""Exact duplicates: texts that are equal once all white space is removed.

Copies are combined in three steps, so that a text which a third of all rows
repeat never meets in one task as rows: first within each task, then within a
salted share of its digest, then across the shares.  Every step groups by the
whole normalised text beside its digest; a digest alone decides nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import SPACES, checkpointed, whole_text
from emberlake.tables import read_table

#: Shares that the rows of one digest are dealt to before they are combined.
SALTS = 16

# One number orders the copies of a text: more code points first, then the
# smaller id, then rows without id.  A decimal lets Spark aggregate by hashing.
_ID_SPAN = 2**65
_ID_TOP = 2**63


def _number(value: int):
    return F.lit(str(value)).cast("decimal(38,0)")


def _rows(documents: DataFrame, salts: int) -> DataFrame:
    text = whole_text()
    bare = F.translate(text, SPACES, "")
    by_id = F.coalesce(_number(_ID_TOP) - F.col("doc_id").cast("decimal(20,0)"), _number(0))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        bare.alias("bare"),
        F.sha2(bare, 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
        (F.length(text).cast("decimal(12,0)") * _number(_ID_SPAN) + by_id).cast("decimal(38,0)").alias("standing"),
    )


def exact_duplicates(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the smallest id.  Null
    texts count as empty and are equal to each other and to blank texts.  Rows
    without id lose every tie; rows that repeat an id and its text are one
    document and share its answer.  Other columns are ignored.
    """
    rows = _rows(documents, salts)
    shares = rows.withColumn("n", F.lit(1).cast("long"))
    if salts > 1:
        shares = rows.groupBy("text_sha256", "salt", "bare").agg(F.max("standing").alias("standing"), F.count(F.lit(1)).alias("n"))
    groups = shares.groupBy("text_sha256", "bare").agg(F.max("standing").alias("best"), F.sum("n").alias("group_size"))
    order = F.col("best") % _number(_ID_SPAN)
    winners = groups.select(
        "text_sha256",
        F.when(order > 0, (_number(_ID_TOP) - order).cast("long")).alias("keep_id"),
        "group_size",
        "best",
    )
    return (
        rows.select("doc_id", "text_sha256", "standing")
        .join(winners, "text_sha256")
        .select("doc_id", "keep_id", "group_size", (F.col("standing") == F.col("best")).alias("kept"), "text_sha256")
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, one row for each text, with all their columns.

    Here the shares of a text are combined in one step: only one row per task
    reaches it, and the texts are dealt out once less.  Of rows that repeat an
    id and its text, the longest original stays; only such rows are dealt out
    whole.
    """
    kept = checkpointed(
        exact_duplicates(documents, salts=1)
        .groupBy(F.col("doc_id").alias("id"), "text_sha256")
        .agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept"))
        .where("kept")
    )
    text = F.coalesce("document.text", F.lit(""))
    digest = F.sha2(F.translate(text, SPACES, ""), 256)
    same = F.col("document.doc_id").eqNullSafe(F.col("id")) & (digest == F.col("text_sha256"))
    rows = documents.select(F.struct("*").alias("document"))
    single = rows.join(kept.where("n = 1"), same, "left_semi")
    repeated = rows.join(kept.where("n > 1"), same).groupBy("id", "text_sha256").agg(F.max_by("document", F.length(text)).alias("document"))
    return single.union(repeated.select("document")).select("document.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
