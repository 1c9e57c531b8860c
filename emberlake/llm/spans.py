"""Where patterns match in a text, and which of these places lie near others, as Spark expressions.

Spark's regular-expression functions return the matched text but not its place.
The pieces between the matches give it: a match starts after all earlier pieces
and matches.  Offsets count code points, ends are exclusive.  A text with very
many matches takes little more than its share of the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlake.llm.running import running

SPANS = "array<struct<start:int,end:int>>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as {SPANS})")


def match_spans(text: Column, pattern: Column, group: int | None = None, least: int = 0) -> Column:
    """Spans of the leftmost, non-overlapping matches of ``pattern``, in order.

    With ``group``, a match counts only if that group has ``least`` code
    points or more; it still uses up its text.
    """
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = whole if group is None else F.regexp_extract_all(text, pattern, F.lit(group))
    matches = F.arrays_zip(whole.alias("whole"), judged.alias("judged"))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, _piece)
    placed = running(pieces, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(False).alias("keep")), lambda before, piece: F.struct(
        (before["end"] + piece["gap"]).alias("start"),
        (before["end"] + piece["gap"] + F.coalesce(piece["length"], F.lit(0))).alias("end"),
        (piece["length"].isNotNull() & (piece["judged"] >= least)).alias("keep"),
    ))
    return F.when(F.size(whole) > 0, _plain(F.filter(placed, lambda p: p["keep"]))).otherwise(no_spans())


def _piece(gap: Column, match: Column) -> Column:
    return F.struct(
        F.length(gap).alias("gap"), F.length(match["whole"]).alias("length"), F.length(match["judged"]).alias("judged")
    )


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def spans_near(spans: Column, others: Column, scope: int, near: bool = True) -> Column:
    """The ``spans`` with one of ``others`` less than ``scope`` code points away (0: overlapping), or those without one.

    An interval join by one sweep.  Each span is met after all the others that
    start early enough, so it lies near one exactly if the furthest end among them reaches it.
    They are returned by their ends.
    """

    def met(s: Column, at: Column, is_other: int) -> Column:
        return F.struct(at.alias("at"), F.lit(is_other).alias("is_other"), s["start"].alias("start"), s["end"].alias("end"))

    met_in_order = F.array_sort(F.concat(
        F.transform(spans, lambda s: met(s, s["end"] + scope, 0)), F.transform(others, lambda o: met(o, o["start"], 1))
    ))
    nowhere = F.struct(F.lit(-scope - 1).alias("reach"), F.lit(False).alias("keep"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    swept = running(met_in_order, nowhere, lambda before, s: F.struct(
        F.when(s["is_other"] == 1, F.greatest(before["reach"], s["end"])).otherwise(before["reach"]).alias("reach"),
        ((s["is_other"] == 0) & ((before["reach"] > s["start"] - scope) == F.lit(near))).alias("keep"),
        s["start"].alias("start"),
        s["end"].alias("end"),
    ))
    return _plain(F.filter(swept, lambda s: s["keep"]))
