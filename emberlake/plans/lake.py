"""Game-event lake jobs: bronze landing, the typed gold load, incremental merges,
re-partitioned copies, player snapshots and read-back of date ranges.

Each job reads raw inputs, transforms them with ``emberlake.operators`` and
writes with Spark's commit protocol; the ``*_report`` style functions taking
``(spark, data_dir)`` run a job over the tables of a data folder and return
what it wrote, read back.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake import schemas, session
from emberlake.functions import events as E
from emberlake.operators import events as ops
from emberlake.operators import quality
from emberlake.sources.files import dataset_exists
from emberlake.sources.storage import remove_own
from emberlake.tables import read_table

GOLD_COLUMNS = ops.GOLD_COLUMNS
# Lineage kept in the incrementally merged gold table so that a landing day
# can be replaced exactly on a rerun.
LINEAGE = ["src_path", "line_no"]
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TASKS_PER_CORE = 4
DATED_FOLDER = r"(?:^|/)data/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def _write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write Parquet partitioned by date columns, replacing only the dates present.

    The rebalance hint spreads a hot date over several tasks (adaptive
    execution splits skewed partitions) instead of funnelling it into one file.
    """
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def write_dated(df: DataFrame, path: str) -> None:
    _write_partitions(df, path, schemas.GOLD_PARTITIONS)


@contextmanager
def typed_lines(lines: DataFrame, int_type: str = "int", float_type: str = "float") -> Iterator[tuple[DataFrame, DataFrame]]:
    """The good lines as gold rows with their ``LINEAGE``, and the bad ones with their reason.

    The lines are parsed once, and the typed rows kept until both parts have been used.
    """
    typed = ops.with_gold_columns(lines, int_type, float_type).persist(StorageLevel.DISK_ONLY)
    try:
        yield ops.gold_rows(typed, extra=LINEAGE), ops.quarantined_rows(typed)
    finally:
        typed.unpersist()


def load_events_to_gold(lines: DataFrame, gold_path: str, quarantine_path: str, lineage: tuple[str, ...] = ()) -> None:
    """Type raw lines into gold and set bad lines aside with their reason.

    Only the event dates present in ``lines`` are replaced, so a rerun over the
    same input adds nothing and other dates stay untouched.  ``lineage`` names
    columns of the lines that gold keeps.
    """
    with typed_lines(lines) as (good, bad):
        write_dated(good.select(*GOLD_COLUMNS, *lineage), gold_path)
        _write_partitions(bad.withColumn("landed", folder_landing_date(F.col("src_path"))), quarantine_path, ["landed"])


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The gold dataset with its year=/month=/day= folders as integer columns."""
    return spark.read.parquet(gold_path)


def gold_for_dates(spark: SparkSession, gold_path: str, start: str, end: str) -> DataFrame:
    """Gold rows of event dates ``start``..``end`` inclusive.

    The predicate uses only partition columns, so Spark prunes the folders and
    scans just the dates in range.
    """
    day = F.make_date("year", "month", "day")
    gold = read_gold(spark, gold_path)
    return gold.where((day >= F.lit(start).cast("date")) & (day <= F.lit(end).cast("date"))).select(
        *[c for c in GOLD_COLUMNS if c not in schemas.GOLD_PARTITIONS], *schemas.GOLD_PARTITIONS
    )


def write_by_type_and_user(gold: DataFrame, path: str) -> None:
    """Rewrite gold rows as a dataset partitioned by event type, then user (replacing it).

    Each pair is a folder with a file of its own, and most hold a few rows.  So the work lies in
    the number of files, not in their size, by which adaptive execution would give them all to
    a few tasks.  A fixed number of partitions keeps every core writing.
    """
    tasks = TASKS_PER_CORE * gold.sparkSession.sparkContext.defaultParallelism
    (
        gold.drop(*schemas.GOLD_PARTITIONS)
        .repartition(tasks, "event_type", "user_id")
        .write.mode("overwrite")
        .partitionBy("event_type", "user_id")
        .parquet(path)
    )


BY_TYPE_USER = T.StructType(
    [f for f in schemas.GOLD_EVENT.fields if f.name not in ("event_type", "user_id", *schemas.GOLD_PARTITIONS)]
    + [T.StructField("event_type", T.StringType()), T.StructField("user_id", T.LongType())]
)


@contextmanager
def listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """For opening a dataset of very many folders.

    Spark lists the folders in tasks of one folder each unless told otherwise.  That takes longer than
    the listing, and what each task reports to the driver outweighs the file names.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_by_type_and_user(spark: SparkSession, path: str) -> DataFrame:
    """The event-type/user dataset read back under its declared schema; the folder
    values become ``event_type`` and ``user_id`` without a type-inference pass."""
    with listed_in_few_tasks(spark):
        return spark.read.schema(BY_TYPE_USER).parquet(path)


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of all ``*.json`` files below ``folder``, as they arrive from the game servers."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("src_path"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )


# --- incremental gold ----------------------------------------------------------------


def folder_landing_date(path):
    """Landing date of a file from its ``data/yyyy-MM-dd/`` folder, null when it has none."""
    text = F.regexp_extract(path, DATED_FOLDER, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def in_partitions(rows: DataFrame, partitions: list[str], wanted: list[Row]) -> DataFrame:
    """Rows of a stored dataset in the partitions ``wanted``; no other partition is read."""
    key = F.concat_ws("/", *[F.col(p).cast("string") for p in partitions])
    return rows.where(key.isin(["/".join(str(w[p]) for p in partitions) for w in wanted]))


def replace_partitions(rows: DataFrame, path: str, partitions: list[str], touched: list[Row]) -> None:
    """Put ``rows`` in place of all that the partitions ``touched`` held.

    The rows may come from these very partitions, so they are checkpointed to the shared folder first.  A
    partition left without rows is replaced by an empty file.
    """
    session.shared_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    _write_partitions(rows, path, partitions)
    filled = {tuple(r) for r in rows.select(*partitions).distinct().collect()}
    for place in touched:  # at most one per calendar date
        if tuple(place[p] for p in partitions) not in filled:
            folder = "/".join(f"{p}={place[p]}" for p in partitions)
            rows.drop(*partitions).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def merge_files(spark: SparkSession, new: DataFrame, files: DataFrame, path: str, partitions: list[str]) -> None:
    """Put the rows ``new`` of ``files`` (``src_path``) in place of what the dataset held of these files.

    A ledger beside the data (``path/_files``) tells which partitions a file has gone
    to.  Those and the ones that the new rows touch are rebuilt as their other
    rows plus the new ones; all others aren't even read.  So no row of
    another file is lost, and loading the same files again changes nothing.
    The ledger is written first: a run that breaks off leaves needless entries, never missing ones.
    """
    ledger = f"{path}/_files"
    places = new.select("src_path", *partitions).distinct().persist(StorageLevel.DISK_ONLY)
    touched = places.select(*partitions)
    if dataset_exists(spark, ledger):
        touched = touched.union(spark.read.parquet(ledger).join(files, "src_path", "left_semi").select(*partitions))
    touched = touched.distinct().collect()  # at most one per calendar date
    places.write.mode("append").parquet(ledger)
    places.unpersist()
    if not dataset_exists(spark, path):
        _write_partitions(new, path, partitions)
        return
    kept = in_partitions(spark.read.parquet(path), partitions, touched).join(files, "src_path", "left_anti")
    replace_partitions(kept.select(*new.columns).unionByName(new), path, partitions, touched)


def merge_landing_day(spark: SparkSession, lines: DataFrame, gold_path: str, landing_day: str) -> None:
    """Merge the files landed on ``landing_day`` into the incremental gold table,
    each good line into its own event date."""
    _merge_into_gold(spark, lines.where(folder_landing_date(F.col("src_path")) == F.lit(landing_day).cast("date")), gold_path)


def _merge_into_gold(spark: SparkSession, lines: DataFrame, gold_path: str) -> None:
    with typed_lines(lines) as (good, _):
        merge_files(spark, good, lines.select("src_path").distinct(), gold_path, schemas.GOLD_PARTITIONS)


def add_event_files(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Add the lines of dated files to the lake: bronze, gold and quarantine below ``out``.

    Files already in the lake stay; adding a file again replaces it.  Gold keeps
    each event's file and line number.
    """
    dated = lines.where(E.landing_date(F.col("src_path")).isNotNull())
    land_bronze(dated, f"{out}/bronze")
    files = dated.select("src_path").distinct()
    with typed_lines(dated) as (good, bad):
        merge_files(spark, good, files, f"{out}/gold", schemas.GOLD_PARTITIONS)
        merge_files(spark, bad.withColumn("landed", E.landing_date(F.col("src_path"))), files, f"{out}/quarantine", ["landed"])


def load_landed_before(spark: SparkSession, lines: DataFrame, gold_path: str, landing_day: str) -> None:
    """Initial incremental gold: every dated file landed before ``landing_day``, in one job."""
    _merge_into_gold(spark, lines.where(folder_landing_date(F.col("src_path")) < F.lit(landing_day).cast("date")), gold_path)


# --- bronze landing and snapshots ----------------------------------------------------


LANDED_TEXT = "value string, delivery string, year int, month int, day int, file string"
LANDED_FOLDERS = ["delivery", "year", "month", "day", "file"]


def land_bronze(
    lines: DataFrame, bronze_path: str, prefix: str = E.BRONZE_PREFIX, accept: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Land every line of dated files unchanged, below the folders of their landing date, and
    return the manifest of files (undated ones rejected).

    The files of one call are a delivery, which lands as a whole or not at all.
    They are written below a folder of their own with their whole source path, so
    files with one name in different folders stay apart.  ``accept`` may look at the
    written lines (``LANDED_TEXT``) and raise an error to refuse them.  Only the
    commit mark at the end makes readers see the delivery.  If anything fails before, all that
    was written is removed and the error raised; a killed run leaves files that no reader looks at.
    Landing a file again replaces it.
    """
    spark = lines.sparkSession
    delivery = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder, manifest_folder = f"{bronze_path}/delivery={delivery}", f"{bronze_path}/_manifest/delivery={delivery}"
    day = E.landing_date(F.col("src_path"))
    landed = lines.where(E.landed_path(F.col("src_path"), prefix).isNotNull()).select(
        F.col("line").alias("value"), F.date_format(day, "yyyy").alias("year"), F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"), F.col("src_path").alias("file"),
    )
    try:
        landed.hint("rebalance", *LANDED_FOLDERS[1:]).write.partitionBy(*LANDED_FOLDERS[1:]).text(folder)
        ops.landing_manifest(lines, prefix).write.parquet(manifest_folder)
        if accept is not None:
            accept(landed_text(spark, bronze_path).where(F.col("delivery") == delivery))
        # One row is one file, which appears at once.
        spark.range(1, numPartitions=1).select(F.lit(delivery).alias("delivery")).write.mode("append").parquet(f"{bronze_path}/_commits")
    except BaseException:
        remove_own(spark, folder)
        remove_own(spark, manifest_folder)
        raise
    return spark.read.parquet(manifest_folder)


def landed_text(spark: SparkSession, bronze_path: str) -> DataFrame:
    """All lines in the bronze zone with the folders that they lie in, one for each file."""
    with listed_in_few_tasks(spark):
        return spark.read.schema(LANDED_TEXT).option("lineSep", "\n").text(bronze_path)


def replace_landed(spark: SparkSession, lines: DataFrame, files: DataFrame, bronze_path: str) -> None:
    """Put ``lines`` (``LANDED_TEXT``) in place of all lines of the stored ``files`` (``LANDED_FOLDERS``)."""
    lines = lines.checkpoint(eager=True)
    padded = [F.lpad(F.col(c).cast("string"), n, "0").alias(c) for c, n in (("year", 4), ("month", 2), ("day", 2))]
    (
        lines.select("value", "delivery", *padded, "file").hint("rebalance", *LANDED_FOLDERS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LANDED_FOLDERS).text(bronze_path)
    )
    emptied = files.join(lines.select(*LANDED_FOLDERS).distinct(), LANDED_FOLDERS, "left_anti")
    nothing = spark.createDataFrame([], "value string")
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for f in emptied.toLocalIterator():  # files that lose every line
        folder = f"delivery={f['delivery']}/year={f['year']:04}/month={f['month']:02}/day={f['day']:02}/file={escape(f['file'])}"
        nothing.write.mode("overwrite").text(f"{bronze_path}/{folder}")


def landed_lines(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The lines of all committed deliveries (``LANDED_TEXT``), each file as it was landed last."""
    if not dataset_exists(spark, f"{bronze_path}/_commits"):
        return spark.createDataFrame([], LANDED_TEXT)
    commits = sorted(r["delivery"] for r in spark.read.parquet(f"{bronze_path}/_commits").collect())  # one per delivery
    lines = landed_text(spark, bronze_path).where(F.col("delivery").isin(commits))
    files = spark.read.option("basePath", f"{bronze_path}/_manifest").parquet(*[f"{bronze_path}/_manifest/delivery={d}" for d in commits])
    last = files.groupBy(F.col("src_path").alias("file")).agg(F.max("delivery").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    if last.isEmpty():
        return lines
    return lines.join(last, (lines["file"] == last["file"]) & (lines["delivery"] < last["last"]), "left_anti")


def read_landed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The event files that ``land_bronze`` wrote, as raw lines with their source path.

    Text files carry no line numbers, so ``line_no`` is null.
    """
    return landed_lines(spark, bronze_path).select(
        F.col("file").alias("src_path"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )


def snapshot_json(players: DataFrame) -> DataFrame:
    """Each player row as one JSON object with its five keys in order, nulls written as null."""
    body = F.to_json(
        F.struct("user_id", "birthday", "sign_in_date", "sex", "country"),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
    return players.select("user_id", body.alias("json"))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A written snapshot as ``(user_id, json)``."""
    body = F.col("value")
    return spark.read.text(path).select(F.get_json_object(body, "$.user_id").cast("long").alias("user_id"), body.alias("json"))


def write_snapshot(players: DataFrame, path: str) -> None:
    """Write the snapshot as JSON lines, replacing the previous one entirely."""
    snapshot_json(players).select(F.col("json").alias("value")).write.mode("overwrite").text(path)


# --- the whole lake job ----------------------------------------------------------------


def run_lake(spark: SparkSession, lines: DataFrame, players: DataFrame, out: str) -> DataFrame:
    """Snapshot the players, land the event files, load gold from what landed, check all
    three, and report each landing day.

    Below ``out`` lie ``snapshot``, ``bronze`` (with its manifest), ``gold``,
    ``quarantine``, ``checks`` and ``report``.  A day's report has its
    files and lines, the lines that reached gold and those rejected, and
    whether gold holds events of the day itself.
    """
    write_snapshot(players, f"{out}/snapshot")
    manifest = land_bronze(lines, f"{out}/bronze")
    load_events_to_gold(read_landed(spark, f"{out}/bronze"), f"{out}/gold", f"{out}/quarantine", lineage=("src_path",))
    gold = read_gold(spark, f"{out}/gold")
    _lake_checks(spark, manifest, out).write.mode("overwrite").parquet(f"{out}/checks")

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(E.landing_date(F.col("src_path")).alias("landing_date")).agg(F.count(F.lit(1)).alias(name))

    landed = manifest.where("status = 'landed'").groupBy("landing_date").agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
    own_dates = gold.select(F.make_date("year", "month", "day").alias("landing_date")).distinct().withColumn("found", F.lit(True))
    days = landed.join(per_day(gold, "gold_rows"), "landing_date", "left")
    days = days.join(per_day(spark.read.parquet(f"{out}/quarantine"), "rejected_rows"), "landing_date", "left")
    report = days.join(own_dates, "landing_date", "left").select(
        "landing_date", "files", "lines",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("gold_rows", "rejected_rows")],
        F.coalesce("found", F.lit(False)).alias("passed"),
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _lake_checks(spark: SparkSession, manifest: DataFrame, out: str) -> DataFrame:
    """``part, check, passed`` for the written snapshot, the landed paths and the gold schema."""
    fields = "user_id bigint, birthday date, sign_in_date date, sex string, country string"
    snapshot = spark.read.schema(fields).json(f"{out}/snapshot")
    found = {
        "snapshot": quality.table_check(snapshot),
        "paths": quality.landed_path_check(manifest),
        "schema": quality.dataset_schema_check(spark, f"{out}/gold", schemas.GOLD_EVENT, ignored=("src_path",)).withColumnRenamed("field", "check"),
    }
    snapshot_part, *rest = [rows.select(F.lit(part).alias("part"), "check", "passed") for part, rows in found.items()]
    for rows in rest:
        snapshot_part = snapshot_part.unionByName(rows)
    return snapshot_part


def gold_rows_per_date(gold: DataFrame) -> DataFrame:
    return gold.groupBy(F.make_date("year", "month", "day").alias("event_date")).agg(F.count(F.lit(1)).alias("n"))


# --- runs over a data folder ---------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "game_event_lines")


def events_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw event lines into a fresh gold dataset and return it read back."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "events_to_gold")
    load_events_to_gold(lines, f"{out}/gold", f"{out}/quarantine")
    return read_gold(spark, f"{out}/gold").select(*GOLD_COLUMNS)


def gold_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold from the raw lines, then compare its written schema with the declared gold schema."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "gold_schema_check")
    load_events_to_gold(lines, f"{out}/gold", f"{out}/quarantine")
    return quality.dataset_schema_check(spark, f"{out}/gold", schemas.GOLD_EVENT)


def events_by_type_and_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed gold events partitioned by event type and user, and read them back."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "events_by_type_and_user")
    write_by_type_and_user(ops.gold_events(lines), f"{out}/by_type_user")
    return read_by_type_and_user(spark, f"{out}/by_type_user")


def gold_events_for_dates(
    spark: SparkSession, data_dir: str, start: str = "2024-03-05", end: str = "2024-03-07"
) -> DataFrame:
    """Load gold, then read back only the event dates ``start``..``end``."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "gold_events_for_dates")
    load_events_to_gold(lines, f"{out}/gold", f"{out}/quarantine")
    return gold_for_dates(spark, f"{out}/gold", start, end)


def events_gold_incremental(spark: SparkSession, data_dir: str, landing_day: str = "2024-03-15") -> DataFrame:
    """Build gold from files landed before ``landing_day``, merge that day in, and
    return the whole gold table."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "events_gold_incremental")
    gold_path = f"{out}/gold"
    load_landed_before(spark, lines, gold_path, landing_day)
    merge_landing_day(spark, lines, gold_path, landing_day)
    return read_gold(spark, gold_path).select(*GOLD_COLUMNS)


def bronze_landing(spark: SparkSession, data_dir: str, prefix: str = E.BRONZE_PREFIX) -> DataFrame:
    """Land the raw event files in the bronze zone and return the manifest."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "bronze_landing")
    return land_bronze(lines, f"{out}/bronze", prefix)


def event_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole lake job into a fresh folder and return its report per landing day."""
    lines = _lines(spark, data_dir)
    return run_lake(spark, lines, read_table(spark, data_dir, "players"), session.run_dir(spark, "event_lake_run"))


def resent_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the re-sent files (``*-retry.json``) to a lake that holds all others, and report
    each event date's gold rows before and after."""
    lines = _lines(spark, data_dir)
    out = session.run_dir(spark, "resent_files_to_lake")
    resent = F.col("src_path").endswith("-retry.json")
    add_event_files(spark, lines.where(~resent), out)
    gold_rows_per_date(read_gold(spark, f"{out}/gold")).write.parquet(f"{out}/before")
    add_event_files(spark, lines.where(resent), out)
    gold = read_gold(spark, f"{out}/gold")
    before = spark.read.parquet(f"{out}/before").withColumnRenamed("n", "rows_before")
    added = gold_rows_per_date(gold.where(resent)).withColumnRenamed("n", "rows_added")
    after = gold_rows_per_date(gold).withColumnRenamed("n", "rows_after")
    report = after.join(before, "event_date", "left").join(added, "event_date", "left")
    return report.select("event_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_added", "rows_after")])


def player_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the player table to JSON lines and return ``(user_id, json)``."""
    session.prepare(spark)
    players = read_table(spark, data_dir, "players")
    out = session.run_dir(spark, "player_snapshot")
    write_snapshot(players, f"{out}/snapshot")
    return read_snapshot(spark, f"{out}/snapshot")


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry point: ``lake --input LINES --output DIR [--players TABLE]``.

    ``LINES`` is a Parquet table of raw lines (src_path, line_no, line), a
    folder of raw JSON files, or a bronze zone, as ``--input-format`` says; gold
    goes to ``DIR/gold`` and rejected lines to ``DIR/quarantine``; the written
    schema is checked against the declared gold schema.  With ``--players``
    the whole lake job runs: player snapshot, bronze landing, gold, checks and
    a report per landing day.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True)
    parser.add_argument("--input-format", choices=["table", "json", "bronze"], default="table")
    parser.add_argument("--players")
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = session.prepare(SparkSession.builder.appName("event_lake").getOrCreate())
    if args.input_format == "table":
        lines = spark.read.parquet(args.input)
    else:
        lines = (read_landed if args.input_format == "bronze" else read_event_files)(spark, args.input)
    if args.players:
        run_lake(spark, lines, spark.read.parquet(args.players), args.output)
        return
    load_events_to_gold(lines, f"{args.output}/gold", f"{args.output}/quarantine")
    report = quality.dataset_schema_check(spark, f"{args.output}/gold", schemas.GOLD_EVENT)
    if report.where(~F.col("passed")).limit(1).count():
        raise SystemExit("written gold schema differs from the declared gold schema")


if __name__ == "__main__":
    main()
