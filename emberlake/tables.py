"""Access to the source tables of a data folder: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, as a pattern that only the table matches.

    A stream takes a plain path for a folder; a pattern may also name a single file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
