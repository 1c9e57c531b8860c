"""Trading jobs: hourly bars, the daily portfolio valuation and its backfill.

The daily job extracts one run date's positions and ticks, writes that day's
hourly bars partitioned by symbol and the day's values, replacing earlier
output for the date.  The backfill runs the same valuation for a whole date
range as one Spark plan with the date in every key, and writes the same dated
folders.
"""

from __future__ import annotations

import argparse
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake import schemas, session
from emberlake.operators import markets as M
from emberlake.operators import risk
from emberlake.sources import files
from emberlake.tables import read_table

RUN_DATE = "2024-03-15"
RANGE = ("2024-03-01", "2024-03-31")
# Dates whose output a backfill writes side by side.
DATES_AT_ONCE = 8


def write_bars(bars: DataFrame, path: str) -> None:
    """Bars as Snappy Parquet partitioned by symbol, overwriting ``path``."""
    bars.write.mode("overwrite").option("compression", "snappy").partitionBy("symbol").parquet(path)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.parquet(path)
    return back.select("time", F.col("symbol").cast("string"), "open", "high", "low", "close", "volume")


def written_bars(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The ``date`` of every bar in some dated folders; a folder may hold none."""
    if not folders:
        return spark.createDataFrame([], "date date")
    reader = spark.read.schema("time timestamp").option("recursiveFileLookup", "true")
    return reader.parquet(*folders).select(F.to_date("time").alias("date"))


def date_folder(run_date: str):
    """The dated folder of a run date, ``yyyy/MM/dd``."""
    return F.date_format(F.lit(run_date).cast("date"), "yyyy/MM/dd")


def run_daily(spark: SparkSession, positions: DataFrame, ticks: DataFrame, run_date: str, out: str) -> DataFrame | None:
    """The daily job for ``run_date``: returns the day's values, or None when the day has no positions.

    Bars go to ``out/bars/yyyy/MM/dd`` (partitioned by symbol) and values to
    ``out/values/yyyy/MM/dd``; both replace earlier output of that date only.
    """
    session.prepare(spark)
    day_pos = M.positions_between(positions, run_date, run_date)
    if day_pos.limit(1).count() == 0:
        return None
    folder = spark.range(1).select(date_folder(run_date)).first()[0]
    day_ticks = M.ticks_between(ticks, run_date, run_date)
    write_bars(M.ohlcv(day_ticks), f"{out}/bars/{folder}")
    values = M.daily_portfolio(positions, ticks, run_date)
    values.write.mode("overwrite").parquet(f"{out}/values/{folder}")
    return spark.read.parquet(f"{out}/values/{folder}")


def run_backfill(spark: SparkSession, positions: DataFrame, ticks: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """Backfill ``start``..``end`` and return the values written for these dates.

    All dates are computed in one plan and staged by date.  Each date with
    positions then goes to the folders that the daily job writes
    (``yyyy/MM/dd``), so either job replaces what the other wrote for a date.
    Dates without positions are skipped.
    """
    session.prepare(spark)
    stage = session.run_dir(spark, "backfill")
    bars = M.ohlcv(M.ticks_between(ticks, start, end)).withColumn("date", F.to_date("time"))
    values = M.portfolio_backfill(positions, ticks, start, end)

    def staged(frame: DataFrame, name: str) -> DataFrame:
        frame.hint("rebalance", "date").write.partitionBy("date").parquet(f"{stage}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{stage}/{name}")

    bars, values = staged(bars, "bars"), staged(values, "values")
    days = [row["date"] for row in values.select("date").distinct().collect()]  # at most one per calendar date
    if not days:
        return values.select("date", "user_id", "total_value")

    def publish(day: dt.date) -> str:
        folder = day.strftime("%Y/%m/%d")
        write_bars(bars.where(F.col("date") == F.lit(day)).drop("date"), f"{out}/bars/{folder}")
        of_day = values.where(F.col("date") == F.lit(day)).select("user_id", "total_value")
        of_day.write.mode("overwrite").parquet(f"{out}/values/{folder}")
        return f"{out}/values/{folder}"

    with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
        written = list(pool.map(publish, days))
    folder = F.regexp_extract("_metadata.file_path", "([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$", 1)
    return spark.read.parquet(*written).select(F.to_date(folder, "yyyy/MM/dd").alias("date"), "user_id", "total_value")


def read_positions(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Positions from a Parquet table, or (``json``) from the extract that ``positions_for_date`` writes."""
    return spark.read.schema(schemas.POSITION).format(fmt).load(path)


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ticks from a Parquet table, or from ``avro`` files without trade ids."""
    return files.read_avro(spark, path, schemas.TICK) if fmt == "avro" else spark.read.parquet(path)


def bars_from_avro(spark: SparkSession, avro_path: str, out: str) -> DataFrame:
    """Read Avro tick files under the declared five-field tick schema and write hourly bars.

    Without a trade id, ties in time are broken by price; bars are written as
    Snappy Parquet partitioned by symbol, overwriting, and returned read back.
    """
    session.prepare(spark)
    ticks = files.read_avro(spark, avro_path, schemas.TICK)
    write_bars(M.ohlcv(ticks), out)
    return read_bars(spark, out)


def run_schedule(spark: SparkSession, positions: DataFrame, ticks_path: str, start: str, end: str, out: str) -> DataFrame:
    """The scheduled job over ``start``..``end`` on its files, with one report row per calendar date.

    Each date's positions are extracted to JSON lines under
    ``out/positions/yyyy/MM/dd``; these files and the Avro ticks below
    ``ticks_path`` are then valued, and bars and values go to the folders of the
    daily job.  A date without positions is skipped and writes nothing.
    """
    session.prepare(spark)
    in_range = M.positions_between(positions, start, end)
    days = [row["last_updated"] for row in in_range.select("last_updated").distinct().collect()]  # at most one per calendar date

    def extract(day: dt.date) -> str:
        folder = f"{out}/positions/{day:%Y/%m/%d}"
        in_range.where(F.col("last_updated") == F.lit(day)).write.mode("overwrite").json(folder)
        return folder

    with ThreadPoolExecutor(DATES_AT_ONCE) as pool:
        folders = list(pool.map(extract, days))
    ticks = files.read_avro(spark, ticks_path, schemas.TICK)
    held = read_positions(spark, folders, "json") if folders else in_range
    values = run_backfill(spark, held, ticks, start, end, out)
    per_date = values.groupBy("date").agg(F.count_distinct("user_id").alias("users"), F.sum("total_value").alias("total_value"))
    ready = M.date_readiness(held, ticks, start, end)
    bar_counts = written_bars(spark, [f"{out}/bars/{day:%Y/%m/%d}" for day in days]).groupBy("date").agg(F.count(F.lit(1)).alias("bars"))
    return ready.join(bar_counts, "date", "left").join(per_date, "date", "left").select(
        "date",
        F.when(F.col("ready"), "done").otherwise("skipped").alias("status"),
        "position_rows",
        "tick_rows",
        F.coalesce("bars", F.lit(0)).alias("bars"),
        F.coalesce("users", F.lit(0)).alias("users"),
        "total_value",
    )


# --- runs over a data folder ---------------------------------------------------------


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, data_dir, "positions"), read_table(spark, data_dir, "ticks")


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ohlcv(_tables(spark, data_dir)[1])


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_close(_tables(spark, data_dir)[1])


def position_values(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    positions, ticks = _tables(spark, data_dir)
    return M.position_values(positions, ticks, run_date)


def daily_portfolio(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Run the daily job for ``run_date`` into a fresh folder and return the values it wrote."""
    positions, ticks = _tables(spark, data_dir)
    out = session.run_dir(spark, "daily_portfolio")
    values = run_daily(spark, positions, ticks, run_date, out)
    if values is None:
        return M.daily_portfolio(positions, ticks, run_date)
    return values.select("user_id", "total_value")


def portfolio_backfill(spark: SparkSession, data_dir: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    positions, ticks = _tables(spark, data_dir)
    out = session.run_dir(spark, "portfolio_backfill")
    return run_backfill(spark, positions, ticks, start, end, out)


def portfolio_as_of(spark: SparkSession, data_dir: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Every trader's portfolio on every date, by the last known holdings and prices."""
    positions, ticks = _tables(spark, data_dir)
    return M.portfolio_as_of(positions, ticks, start, end)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str, run_date: str = RANGE[1], days: int = risk.DAYS) -> DataFrame:
    """What each trader could lose in a day, going by the price moves of the past days."""
    positions, ticks = _tables(spark, data_dir)
    return risk.value_at_risk(positions, ticks, run_date, days)


def positions_for_date(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Extract one run date's positions (the filter is pushed into the scan) and write them
    as JSON lines under the date's ``yyyy/MM/dd`` folder."""
    positions, _ = _tables(spark, data_dir)
    out = session.run_dir(spark, "positions_for_date")
    folder = spark.range(1).select(date_folder(run_date)).first()[0]
    M.positions_between(positions, run_date, run_date).write.mode("overwrite").json(f"{out}/{folder}")
    return read_positions(spark, f"{out}/{folder}", "json").withColumn("folder", F.lit(folder))


def date_readiness(spark: SparkSession, data_dir: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    positions, ticks = _tables(spark, data_dir)
    return M.date_readiness(positions, ticks, start, end)


def unpriced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    positions, ticks = _tables(spark, data_dir)
    return M.unpriced_positions(positions, ticks)


def portfolio_change(spark: SparkSession, data_dir: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    positions, ticks = _tables(spark, data_dir)
    return M.portfolio_change(M.portfolio_backfill(positions, ticks, start, end))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_quantiles(_tables(spark, data_dir)[1])


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry point: ``daily_portfolio --date D --positions P --ticks T --output DIR``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--date", required=True)
    parser.add_argument("--positions", required=True)
    parser.add_argument("--ticks", required=True)
    parser.add_argument("--positions-format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--ticks-format", choices=["parquet", "avro"], default="parquet")
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = session.prepare(SparkSession.builder.appName("daily_portfolio").getOrCreate())
    positions = read_positions(spark, args.positions, args.positions_format)
    values = run_daily(spark, positions, read_ticks(spark, args.ticks, args.ticks_format), args.date, args.output)
    if values is None:
        print(f"no positions on {args.date}; skipped")


if __name__ == "__main__":
    main()
