"""Changes to a game-event lake that already holds data: a delivery that fails, wider
numbers, and players whose data must go.

Each change rewrites only what it has to, can be run again after a failure,
and reports what it did for each date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake import schemas, session
from emberlake.functions import events as E
from emberlake.operators import events as ops
from emberlake.operators import quality
from emberlake.plans import lake
from emberlake.tables import read_table

#: The number slots of an attribute in wide gold.
WIDE_SLOTS = {"int_value": T.LongType(), "float_value": T.DoubleType()}


def wide_gold_schema() -> T.StructType:
    """The gold schema with 64-bit attribute numbers."""
    slots = schemas.GOLD_EVENT["event_attribute"].dataType.elementType
    wide = T.ArrayType(T.StructType([T.StructField(f.name, WIDE_SLOTS.get(f.name, f.dataType)) for f in slots]))
    return T.StructType([T.StructField(f.name, wide if f.name == "event_attribute" else f.dataType) for f in schemas.GOLD_EVENT])


def event_date() -> Column:
    return F.make_date("year", "month", "day").alias("event_date")


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(E.landing_date(F.col("src_path")).isNotNull())


# --- a delivery that fails -----------------------------------------------------------------


def land_after_failure(spark: SparkSession, held: DataFrame, delivery: DataFrame, bronze: str, out: str) -> DataFrame:
    """Land ``held``, then a delivery that is refused once its files are written, then the same delivery again.

    Returns each landing date's lines before the first attempt, after it, and after the second.
    """

    def count(name: str) -> DataFrame:
        day = F.make_date("year", "month", "day").alias("landing_date")
        lake.landed_lines(spark, bronze).groupBy(day).agg(F.count(F.lit(1)).alias(name)).write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def refuse(written: DataFrame) -> None:
        raise RuntimeError(f"delivery refused with {written.count()} lines written")

    lake.land_bronze(held, bronze)
    counts = [count("lines_before")]
    try:
        lake.land_bronze(delivery, bronze, accept=refuse)
    except RuntimeError as error:
        spark.createDataFrame([(str(error),)], "error string").write.parquet(f"{out}/failures")
    counts.append(count("lines_after_failure"))
    lake.land_bronze(delivery, bronze)
    report = count("lines_after_retry")
    for earlier in counts:
        report = report.join(earlier, "landing_date", "left")
    names = ["lines_before", "lines_after_failure", "lines_after_retry"]
    return report.select("landing_date", *[F.coalesce(name, F.lit(0)).alias(name) for name in names])


def failed_landing_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all event files but the re-sent ones; land those in a delivery that first fails."""
    session.prepare(spark)
    lines, out = _dated(read_table(spark, data_dir, "game_event_lines")), session.run_dir(spark, "failed_landing_undo")
    resent = F.col("src_path").endswith("-retry.json")
    return land_after_failure(spark, lines.where(~resent), lines.where(resent), f"{out}/bronze", out)


# --- wider numbers ---------------------------------------------------------------------------


def widen_gold(spark: SparkSession, lines: DataFrame, gold: str, quarantine: str) -> DataFrame:
    """Give gold's attribute numbers 64 bits, and bring back the lines quarantined only for their size.

    A 32-bit number can't be made exact again, so every date is typed anew from
    the raw ``lines`` that gold was loaded from.  Gold dates are replaced first and the quarantine
    last, so after a failure the same call does the rest.  Raises an error unless
    every gold file then has the wide schema.  Returns a report per event date.
    """
    out = session.run_dir(spark, "widen_gold")
    lake.gold_rows_per_date(lake.read_gold(spark, gold)).write.parquet(f"{out}/before")
    with lake.typed_lines(lines, "bigint", "double") as (good, bad):
        lake.write_dated(good.select(*ops.GOLD_COLUMNS), gold)
        # Partitions without a bad line now have to be emptied too.
        places = spark.read.parquet(quarantine).select("landed").distinct().collect()
        rejected = bad.withColumn("landed", lake.folder_landing_date(F.col("src_path")))
        lake.replace_partitions(rejected, quarantine, ["landed"], places)
    wrong = quality.dataset_schema_check(spark, gold, wide_gold_schema()).where("not passed").collect()
    if wrong:
        raise RuntimeError(f"gold fields without the wide schema in every file: {[r['field'] for r in wrong]}")
    wide = lake.read_gold(spark, gold)
    greatest = F.array_max(F.transform("event_attribute", lambda a: a["int_value"]))
    numbers = F.filter(F.transform("event_attribute", lambda a: a["float_value"]), lambda x: x.isNotNull())
    total = F.when(F.size(numbers) > 0, F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b))
    after = wide.groupBy(event_date()).agg(F.count(F.lit(1)).alias("rows_after"), F.max(greatest).alias("greatest_int"), F.sum(total).alias("float_total"))
    before = spark.read.parquet(f"{out}/before").withColumnRenamed("n", "rows_before")
    n = F.coalesce("rows_before", F.lit(0))
    return after.join(before, "event_date", "left").select(
        "event_date", n.alias("rows_before"), (F.col("rows_after") - n).alias("rows_recovered"), "rows_after", "greatest_int", "float_total"
    )


def gold_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold with 32-bit numbers, then widen it."""
    session.prepare(spark)
    lines, out = read_table(spark, data_dir, "game_event_lines"), session.run_dir(spark, "gold_widening")
    lake.load_events_to_gold(lines, f"{out}/gold", f"{out}/quarantine")
    return widen_gold(spark, lines, f"{out}/gold", f"{out}/quarantine")


# --- players whose data must go -----------------------------------------------------------------


def purge_players(spark: SparkSession, players: DataFrame, lake_path: str) -> DataFrame:
    """Remove all data of players who aren't in ``players`` from bronze, quarantine and gold below ``lake_path``.

    In bronze, every stored copy of a file is purged, also those that a later delivery
    replaced.  Files and dates without such players aren't rewritten.  Each part is
    replaced file by file or date by date, so after a failure the same call does the rest;
    gold, which the report is about, comes last.  Returns a report per event date.
    """
    known = players.select("user_id").distinct()

    def unknown(rows: DataFrame) -> DataFrame:
        """Players named in ``rows`` but not known: one row each, however many events a player has."""
        return rows.select("user_id").where("user_id is not null").distinct().join(known, "user_id", "left_anti")

    def named(lines: DataFrame, line: str) -> DataFrame:
        parsed = E.parse_lines(lines, line)
        return parsed.withColumn("user_id", F.when(E.is_object(), E.integer_field("user_id"))).drop("_v")

    bronze = f"{lake_path}/bronze"
    landed = named(lake.landed_text(spark, bronze), "value")
    gone = unknown(landed).union(unknown(lake.read_gold(spark, f"{lake_path}/gold"))).distinct().checkpoint()
    files = landed.join(gone, "user_id", "left_semi").select(*lake.LANDED_FOLDERS).distinct().checkpoint()
    kept = landed.join(files, lake.LANDED_FOLDERS, "left_semi").join(gone, "user_id", "left_anti")
    lake.replace_landed(spark, kept.select("value", *lake.LANDED_FOLDERS), files, bronze)

    quarantine = f"{lake_path}/quarantine"
    rejected = named(spark.read.parquet(quarantine), "line")
    touched = rejected.join(gone, "user_id", "left_semi").select("landed").distinct().collect()
    if touched:
        rest = lake.in_partitions(rejected, ["landed"], touched).join(gone, "user_id", "left_anti").drop("user_id")
        lake.replace_partitions(rest, quarantine, ["landed"], touched)

    out, path = session.run_dir(spark, "purge_players"), f"{lake_path}/gold"
    gold = lake.read_gold(spark, path)
    removed = gold.join(gone, "user_id", "left_semi").groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows_removed"), F.countDistinct("user_id").alias("players_removed")
    )
    rows = gold.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows_before")).join(removed, schemas.GOLD_PARTITIONS, "left")
    lost, players_lost = F.coalesce("rows_removed", F.lit(0)), F.coalesce("players_removed", F.lit(0))
    rows.select(
        event_date(), "rows_before", lost.alias("rows_removed"), (F.col("rows_before") - lost).alias("rows_after"), players_lost.alias("players_removed")
    ).write.parquet(f"{out}/report")
    touched = removed.select(*schemas.GOLD_PARTITIONS).collect()
    if touched:
        rest = lake.in_partitions(gold, schemas.GOLD_PARTITIONS, touched).join(gone, "user_id", "left_anti").select(*gold.columns)
        lake.replace_partitions(rest, path, schemas.GOLD_PARTITIONS, touched)
    return spark.read.parquet(f"{out}/report")


def purge_deleted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a lake with all dated event files, then purge it of players missing from the player table."""
    session.prepare(spark)
    out = session.run_dir(spark, "purge_deleted_players")
    lake.add_event_files(spark, read_table(spark, data_dir, "game_event_lines"), out)
    return purge_players(spark, read_table(spark, data_dir, "players"), out)
