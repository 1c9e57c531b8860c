"""Data-quality checks that return ``(check, passed, violations)``-style rows.

Every check is one or two aggregates over the checked table, so it runs as a
distributed job of the same cost as a count, whatever the table's size.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions import events as E

# Required columns of the player snapshot, and its key.
PLAYER_COLUMNS = ("user_id", "birthday", "sign_in_date", "sex", "country")
PLAYER_KEY = "user_id"
# Default pattern of a landed bronze-zone event file, matched from the path's start.
LANDED_PATTERN = r"bronze-zone/event_info/\d{4}/\d{2}/\d{2}/[A-Za-z0-9\-]+\.json"

# Files whose footers are read at the same time.
FOOTERS_AT_ONCE = 16

CHECK_SCHEMA = "check string, passed boolean, violations bigint"


def table_check(
    df: DataFrame,
    required: tuple[str, ...] | list[str] = PLAYER_COLUMNS,
    key: str = PLAYER_KEY,
    expected_rows: int | None = None,
) -> DataFrame:
    """Presence and non-null checks per required column, key uniqueness, and
    optionally the row count, as ``(check, passed, violations)`` rows.

    Null counts come from one aggregate over the table; key repeats from one
    ``groupBy(key)`` (rows whose key is null or held by more than one row).
    """
    present = [c for c in required if c in df.columns]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in present],
    )
    parts = []
    for c in required:
        parts.append(F.struct(F.lit(f"present:{c}").alias("check"), F.lit(0 if c in present else 1).cast("bigint").alias("violations")))
        nulls = F.col(f"_null_{c}") if c in present else F.lit(None)
        parts.append(F.struct(F.lit(f"not_null:{c}").alias("check"), nulls.cast("bigint").alias("violations")))
    if expected_rows is not None:
        parts.append(
            F.struct(F.lit("row_count").alias("check"), F.abs(F.col("_rows") - F.lit(expected_rows)).cast("bigint").alias("violations"))
        )
    per_column = stats.select(F.explode(F.array(*parts)).alias("c")).select("c.*")

    if key in df.columns:
        counts = df.groupBy(key).count()
        dup = counts.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("count") > 1), F.col("count"))), F.lit(0)).alias("violations")
        )
    else:
        dup = df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("violations"))
    unique = dup.select(F.lit(f"unique_key:{key}").alias("check"), F.col("violations").cast("bigint"))
    out = per_column.unionByName(unique)
    return out.select("check", F.coalesce(F.col("violations") == 0, F.lit(False)).alias("passed"), "violations")


def key_check(df: DataFrame, table_name: str, key_columns: list[str]) -> DataFrame:
    """Rows, rows with a null key column, and distinct non-null keys held by more than one row.

    One ``groupBy`` over the key (partially aggregated before the shuffle)
    followed by a single-row aggregate of the group counts.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_columns])
    groups = df.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(~any_null & (F.col("_n") > 1)).alias("repeated_keys"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key_columns)).alias("key_columns"),
        "rows",
        "null_keys",
        "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
    )


def landed_path_check(lines: DataFrame, pattern: str = LANDED_PATTERN, prefix: str = E.BRONZE_PREFIX) -> DataFrame:
    """Whether every distinct raw file's landed bronze path matches ``pattern`` from its start."""
    files = lines.select("src_path").distinct()
    landed = E.landed_path(F.col("src_path"), prefix)
    ok = F.coalesce(landed.rlike("^(?:" + pattern + ")"), F.lit(False))
    return files.agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~ok).alias("violations")
    ).select(
        F.lit("landed_path_pattern").alias("check"), "files", "violations", (F.col("violations") == 0).alias("passed")
    )


def schema_check(spark: SparkSession, found: T.StructType, expected: T.StructType) -> DataFrame:
    """Field-by-field comparison of two schemas, in any order, ignoring nullability.

    Works on schema metadata only: one row per field name of either side.
    """
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    got = {f.name: f.dataType.simpleString() for f in found.fields}
    names = list(exp) + [n for n in got if n not in exp]
    rows = [(n, exp.get(n), got.get(n), exp.get(n) is not None and exp.get(n) == got.get(n)) for n in names]
    return spark.createDataFrame(rows, "field string, expected_type string, found_type string, passed boolean")


def dataset_schema_check(spark: SparkSession, path: str, expected: T.StructType, ignored: tuple[str, ...] = ()) -> DataFrame:
    """``schema_check`` of every file of a Parquet dataset, with its partition folders as columns.

    A field passes only if all files have it with the expected type.  Where one file
    differs, ``found_type`` is the type of the first that does, null if it lacks the field.
    Fields named in ``ignored`` may be there.  Only footers are read, several at a time, and each
    distinct schema is compared once.
    """
    dataset = spark.read.parquet(path)
    files = [unquote(file) for file in dataset.inputFiles()]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = dict.fromkeys(pool.map(lambda file: spark.read.parquet(file).schema.json(), files))
    types: dict[str, list[str | None]] = {}
    schemas = [{f.name: f.dataType.simpleString() for f in T.StructType.fromJson(json.loads(text)).fields} for text in found]
    folders = {f.name: f.dataType.simpleString() for f in dataset.schema.fields if not any(f.name in fields for fields in schemas)}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    for name in dict.fromkeys([*wanted, *folders, *(name for fields in schemas for name in fields)]):
        types[name] = [(folders | fields).get(name) for fields in schemas or [{}]]
    rows = []
    for name, each in types.items():
        if name not in ignored:
            want = wanted.get(name)
            differing = [t for t in each if t != want]
            rows.append((name, want, differing[0] if differing else want, want is not None and not differing))
    return spark.createDataFrame(rows, "field string, expected_type string, found_type string, passed boolean")
