"""Review-text jobs: helpful-review counts and token counts as spark-submit
entry points, and the review reports over a data folder."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake import session
from emberlake.operators import related
from emberlake.operators import reviews as R
from emberlake.sources import files
from emberlake.tables import read_table, table_path

LOOKUP_PRODUCT = "B0HOTDEAL1"


def run_helpful_reviews(spark: SparkSession, input_folder: str, output: str, name_glob: str = "*.parquet") -> DataFrame:
    """Read every review shard under ``input_folder`` with the declared schema and
    write helpful-review counts as Parquet, replacing earlier output."""
    counts = R.helpful_counts(files.read_reviews(spark, input_folder, name_glob))
    counts.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_word_count(spark: SparkSession, input_folder: str, output: str, name_glob: str = "*.parquet") -> DataFrame:
    """Count every token of all review bodies and write ``count<TAB>token`` text lines."""
    counts = R.word_counts(files.read_reviews(spark, input_folder, name_glob))
    R.count_lines(counts).write.mode("overwrite").text(output)
    return R.counts_from_lines(spark.read.text(output))


# --- runs over a data folder ---------------------------------------------------------


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "reviews")


def helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    out = session.run_dir(spark, "helpful_reviews")
    return run_helpful_reviews(spark, table_path(data_dir, "reviews"), out)


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    out = session.run_dir(spark, "review_word_count")
    return run_word_count(spark, table_path(data_dir, "reviews"), out)


def top_words(spark: SparkSession, data_dir: str, k: int = R.CORPUS_TOP) -> DataFrame:
    return R.top_words(R.word_counts(_reviews(spark, data_dir)), k)


def distinctive_words_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinctive_by(_reviews(spark, data_dir), "product_id")


def distinctive_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinctive_by(_reviews(spark, data_dir), "product_category")


def distinctive_word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = _reviews(spark, data_dir)
    return R.distinctive_coverage(R.distinctive_by(reviews, "product_id"), R.distinctive_by(reviews, "product_category"))


def product_words_lookup(spark: SparkSession, data_dir: str, product_id: str = LOOKUP_PRODUCT) -> DataFrame:
    return R.distinctive_for_product(_reviews(spark, data_dir), product_id).select("product_id", "rank", "word", "count")


def reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ids_per_product(_reviews(spark, data_dir))


def also_reviewed_products(spark: SparkSession, data_dir: str, k: int = related.RELATED) -> DataFrame:
    """The products most similar to each product by who reviewed them."""
    return related.also_reviewed(_reviews(spark, data_dir), k)


def negative_review_samples(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    return R.negative_samples(_reviews(spark, data_dir), seed)


def review_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _reviews(spark, data_dir).limit(n)


def review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review shard found recursively under the folder, read with the declared schema."""
    session.prepare(spark)
    return R.with_review_date(files.read_reviews(spark, table_path(data_dir, "reviews")))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    from emberlake.operators import sketches

    return sketches.approx_top_tokens(_reviews(spark, data_dir))


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry point: ``review_jobs helpful|wordcount --input DIR --output DIR``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["helpful", "wordcount"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = session.prepare(SparkSession.builder.appName(f"reviews-{args.job}").getOrCreate())
    if args.job == "helpful":
        run_helpful_reviews(spark, args.input, args.output)
    else:
        run_word_count(spark, args.input, args.output)


if __name__ == "__main__":
    main()
