"""Column expressions and storage helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.session import shared_dir

#: ASCII white space: the characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept in the folder that the cluster shares.

    Later steps read the stored rows, so a lost executor never makes them
    repeat (or re-randomise) the work before this point.
    """
    spark: SparkSession = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return frame.checkpoint(eager=True)
