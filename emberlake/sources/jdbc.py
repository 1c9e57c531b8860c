"""Database tables read over JDBC in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal stretches of the key for which the database counts its rows.
STRETCHES = 2000


def key_histogram(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> list[tuple[int, int]]:
    """``(first key, rows)`` of equal stretches of a whole-number key, counted by the database; none if it has no key."""

    def ask(query: str) -> list:
        return [tuple(r) for r in spark.read.jdbc(url, f"({query}) q", properties=properties or {}).collect()]

    low, high = ask(f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")[0]
    if low is None:
        return []
    low, width = int(low), max(1, (int(high) - int(low)) // STRETCHES + 1)
    stretch = f"FLOOR(({key} - ({low})) / {width}.0)"
    counted = ask(f"SELECT {stretch} AS stretch, COUNT(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {stretch}")
    return sorted((low + int(i) * width, int(n)) for i, n in counted)


def range_predicates(key: str, histogram: list[tuple[int, int]], partitions: int) -> list[str]:
    """Conditions that deal all rows to at most ``partitions`` key ranges with about equal numbers of rows.

    Keys are often dense in some places and sparse in others, so equal stretches of
    the key would make very unequal tasks.  Every row fits exactly one condition; null keys go with the first.
    """
    total, seen, starts = sum(n for _, n in histogram), 0, []
    for first, n in histogram:
        if seen * partitions >= total * (len(starts) + 1):
            starts.append(first)
        seen += n
    lows, highs = [None, *starts], [*starts, None]
    ranges = []
    for low, high in zip(lows, highs):
        limits = [f"{key} >= {low}"] * (low is not None) + [f"{key} < {high}"] * (high is not None)
        within = " AND ".join(limits) or "1 = 1"
        ranges.append(f"({within}) OR {key} IS NULL" if low is None else within)
    return ranges


def read_table(
    spark: SparkSession, url: str, table: str, key: str, num_partitions: int, properties: dict | None = None
) -> DataFrame:
    """Snapshot a whole table as up to ``num_partitions`` parallel reads of about equal size.

    Each is one query over a range of a whole-number key, so no single
    connection or task carries the whole table.  An empty table gives no rows.
    """
    predicates = range_predicates(key, key_histogram(spark, url, table, key, properties), num_partitions)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def read_rows_for_date(
    spark: SparkSession, url: str, table: str, date_column: str, run_date: str, properties: dict | None = None
) -> DataFrame:
    """Rows whose ``date_column`` equals ``run_date``; the filter runs inside the database."""
    return spark.read.jdbc(url, table, properties=properties or {}).where(
        F.col(date_column) == F.lit(run_date).cast("date")
    )
