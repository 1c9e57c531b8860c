"""Message-log topics: a Kafka topic when broker options are given, else a stored log.

A stored log is a Parquet table with the columns of Kafka's records (key, value,
topic, partition, timestamp, timestampType).  Records are assigned to topic
partitions by a hash of the key, so records with one key share a partition, as
Kafka's default partitioner does; records without a key are spread by a hash
of their value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake import schemas

DEFAULT_PARTITIONS = 3


def topic_partition(num_partitions: int):
    """Topic partition of a record: hash of the key, or of the value when the key is null."""
    by = F.coalesce(F.col("key"), F.col("value"))
    return F.pmod(F.hash(by), F.lit(num_partitions)).cast("int")


def write_topic(
    records: DataFrame,
    topic: str,
    target: str | None = None,
    kafka_options: dict | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Write ``key``/``value`` records (and ``timestamp`` when present) to a topic, each once.

    With ``kafka_options`` the records go to Kafka through Spark's Kafka sink.
    Otherwise the stored log at ``target`` is replaced, so a rerun leaves no
    second copy.  Its records have no offsets, which only a broker assigns, so
    every task writes its own records and nothing is shuffled.
    """
    if kafka_options:
        writer = records.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    has_ts = "timestamp" in records.columns
    ts = F.col("timestamp") if has_ts else F.current_timestamp()
    log = records.select(
        "key", "value", F.lit(topic).alias("topic"), topic_partition(num_partitions).alias("partition"),
        ts.cast("timestamp").alias("timestamp"), F.lit(0 if has_ts else 1).alias("timestampType"),
    )
    log.write.mode("overwrite").parquet(target)


def read_topic(spark: SparkSession, target: str) -> DataFrame:
    """A stored log read back as a table in the Kafka record schema; offsets that it lacks are null."""
    return spark.read.schema(schemas.LOG_RECORD).parquet(target)
