"""File sources and sinks: Parquet shards, JSON lines, Avro, text and file manifests."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake import schemas

# Spark's Avro source: short name first, then its class name (the short name is
# registered only when the avro module's service file is on the classpath).
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Whether the dataset was ever written.  Any other trouble with reading it is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_shards(
    spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*.parquet"
) -> DataFrame:
    """Every Parquet shard below ``folder`` whose file name matches ``name_glob``,
    found recursively, read under the declared ``schema`` rather than the files' own."""
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .parquet(folder)
    )


def read_reviews(spark: SparkSession, folder: str, name_glob: str = "*.parquet") -> DataFrame:
    """Review shards under the declared 14-column review schema."""
    return read_shards(spark, folder, schemas.REVIEW, name_glob)


def read_avro(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Avro files under ``path`` read with a declared schema."""
    error = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).schema(schema).load(path)
        except Exception as exc:  # the data source is looked up when the scan is resolved
            error = exc
    raise RuntimeError("no Avro data source on the classpath") from error


def write_avro(df: DataFrame, path: str) -> None:
    """Write ``df`` as Avro files, replacing ``path``."""
    error = None
    for fmt in AVRO_FORMATS:
        try:
            df.write.mode("overwrite").format(fmt).save(path)
            return
        except Exception as exc:
            error = exc
    raise RuntimeError("no Avro data source on the classpath") from error


def json_lines(lines: DataFrame, schema: str, line: str = "line") -> DataFrame:
    """Parse a column of JSON text under a declared schema (no inference pass).

    Rows whose text is not a JSON object are dropped; a field of the wrong type
    comes out null while the row's other fields are kept.
    """
    obj = F.expr(f"coalesce(startswith(schema_of_variant(try_parse_json({line})), 'OBJECT'), false)")
    return lines.where(obj).select(F.from_json(F.col(line), schema).alias("_j")).select("_j.*")


def _variant_schema_to_ddl(schema: str) -> str:
    """Turn a ``schema_of_variant`` type string into a Spark DDL type."""
    ddl = schema.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")
    return ddl.replace("STRUCT<>", "VARIANT")


def infer_json_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse a column of JSON text with a schema inferred from the data itself.

    Inference is one distributed aggregate (``schema_of_variant_agg`` merges
    the per-row schemas map-side); only the merged schema string reaches the
    driver.  Fields whose JSON type differs between rows come out as VARIANT.
    Lines that are not JSON objects give no row.
    """
    parsed = lines.select(F.try_parse_json(F.col(line)).alias("_v")).where(
        F.expr("startswith(schema_of_variant(_v), 'OBJECT')")
    )
    merged = parsed.agg(F.expr("schema_of_variant_agg(_v)").alias("s")).first()
    if merged is None or merged["s"] is None:
        return parsed.select(F.col("_v").alias("value"))
    ddl = _variant_schema_to_ddl(merged["s"])
    return parsed.select(F.expr(f"try_variant_get(_v, '$', '{ddl}')").alias("_j")).select("_j.*")


def file_manifest(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """Every non-empty file below ``root``: path, size and modification time.

    Only file metadata is read (the ``binaryFile`` source without its
    ``content`` column), so listing is cheap at any size.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .load(root)
        .select("path", "length", "modificationTime")
    )
