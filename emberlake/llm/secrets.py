"""Secrets in texts, and credentials whose parts lie in different places.

Three patterns find secrets that show by themselves: assignments to secret
names, access identifiers and long hexadecimal runs.  Other parts prove nothing
alone: a random-looking token, or an endpoint.  Such weak candidates are
reported only where an interval join of the parts of one scope completes a
credential: the token lies near an access identifier, or near an endpoint.

All of it is one pass of column expressions over each row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import whole_text
from emberlake.llm.spans import match_spans, no_spans, spans_near
from emberlake.tables import read_table

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_ID = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{24,}"
#: Weak parts: 32 or more token characters with letters of both cases and digits; service addresses.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}"
ENDPOINT = r"(?:https?|s3|ftp|postgres|mysql|redis|mongodb)://[^\s\"'<>]+"
#: Code points around a weak part in which its complement must lie.
SCOPE = 240

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "linked")


def _labelled(spans: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _listed(by_kind: dict[str, Column]) -> Column:
    """All spans as ``kind:start:end``, by start and then kind, comma-joined."""
    parts = [_labelled(spans, kind) for kind, spans in by_kind.items()]
    each = F.transform(F.array_sort(F.concat(*parts)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(each, ",")


def secret_spans(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and an array of ``start, end`` spans per kind of secret.

    ``linked`` holds the weak tokens completed by an access identifier or an
    endpoint within ``scope`` code points, unless an assignment already covers
    them.  Null and empty texts have no spans; other columns are ignored.
    """
    text = whole_text()
    found = documents.select(
        F.col("doc_id"),
        match_spans(text, F.lit(ASSIGNMENT), group=2, least=6).alias("assign"),
        match_spans(text, F.lit(ACCESS_ID), group=0, least=20).alias("access"),
        match_spans(text, F.lit(HEX_RUN)).alias("hex"),
        F.when(text.rlike(r"AKIA|://"), match_spans(text, F.lit(TOKEN))).alias("weak"),
        F.when(text.contains("://"), match_spans(text, F.lit(ENDPOINT))).alias("endpoint"),
    )
    complements = F.concat("access", F.coalesce("endpoint", no_spans()))
    completed = spans_near(F.col("weak"), complements, scope)
    linked = spans_near(spans_near(completed, complements, 0, near=False), F.col("assign"), 0, near=False)
    linked = F.when(F.size("weak") > 0, linked).otherwise(no_spans())
    return found.select("doc_id", "assign", "access", "hex", linked.alias("linked"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain finds, and all spans."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    plain = {k: F.col(k) for k in KINDS[:3]}
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(plain | {"linked": F.col("linked")}).alias("spans"),
    )
