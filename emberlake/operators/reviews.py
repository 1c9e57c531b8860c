"""Review-text operators: helpful counts, token counts, top and distinctive words,
review-id arrays and seeded negative samples.

Tokens are the pieces of ``review_body`` between single spaces (``split`` at
every space, so doubled or leading spaces give empty tokens); case,
punctuation, newlines and markup stay inside tokens, and a null body gives no
tokens.  Tokens compare by code points: Spark orders strings by their UTF-8
bytes, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Thresholds of a helpful, well-rated review.
MIN_STARS = 4
MIN_HELPFUL_VOTES = 10
# Size of the corpus top list, and the per-group count of distinctive words.
CORPUS_TOP = 1000
GROUP_TOP = 5
# Negative samples per product.
NEGATIVES = 5
# Salt buckets per product when numbering review ids; spreads a hot product's ids over tasks.
ID_SALTS = 64
# Hash buckets of products for the two-level prefix sum of block offsets.
OFFSET_BUCKETS = 256

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def review_date(text: Column) -> Column:
    """A review date when the text is exactly ``yyyy-MM-dd`` and a real calendar date, else null."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def with_review_date(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_date", review_date(F.col("review_date")))


def helpful_counts(reviews: DataFrame, min_stars: int = MIN_STARS, min_votes: int = MIN_HELPFUL_VOTES) -> DataFrame:
    """Well-rated, helpful reviews counted per product and review date (a null date is its own group)."""
    kept = reviews.where((F.col("star_rating") >= min_stars) & (F.col("helpful_votes") >= min_votes))
    return kept.groupBy("product_id", review_date(F.col("review_date")).alias("review_date")).agg(
        F.count(F.lit(1)).alias("count")
    )


def tokens(body: Column) -> Column:
    """The body split at every single space; null for a null body."""
    return F.split(body, " ", -1)


def token_rows(reviews: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns."""
    return reviews.select(*keep, F.explode(tokens(F.col("review_body"))).alias("word"))


def word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (partial counts are combined before the shuffle)."""
    return token_rows(reviews).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_lines(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``count<TAB>token``; backslashes, newlines and carriage returns escaped."""
    word = F.regexp_replace(F.col("word"), r"\\", r"\\\\")
    word = F.regexp_replace(word, "\n", r"\\n")
    word = F.regexp_replace(word, "\r", r"\\r")
    return counts.select(F.concat_ws("\t", F.col("count").cast("string"), word).alias("value"))


def counts_from_lines(lines: DataFrame) -> DataFrame:
    """``word, count`` from the lines of ``count_lines``; NUL stands in for a backslash meanwhile."""
    count, word = F.split_part("value", F.lit("\t"), F.lit(1)), F.substring("value", F.instr("value", "\t") + 1, F.length("value"))
    for escaped, plain in (("\\\\", "\0"), ("\\n", "\n"), ("\\r", "\r"), ("\0", "\\")):
        word = F.replace(word, F.lit(escaped), F.lit(plain))
    return lines.select(word.alias("word"), count.cast("long").alias("count"))


def top_words(counts: DataFrame, k: int = CORPUS_TOP) -> DataFrame:
    """The ``k`` most frequent tokens, ranked by count descending then token ascending.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, never a global sort; ranks are then numbered
    over those ``k`` rows.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


def group_word_counts(reviews: DataFrame, group: str) -> DataFrame:
    """Occurrences of each token per group."""
    return token_rows(reviews, group).groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))


def distinctive_words(
    group_counts: DataFrame, corpus_counts: DataFrame, group: str, k: int = GROUP_TOP, corpus_top: int = CORPUS_TOP
) -> DataFrame:
    """Per group, the ``k`` most frequent tokens outside the corpus's ``corpus_top`` tokens.

    The top list has at most ``corpus_top`` rows, so it is broadcast for the
    anti-join.  The per-group ranking filter becomes a ``WindowGroupLimit``
    that keeps only ``k`` candidates per group on each side of the shuffle,
    so a hot group never ships all of its tokens to one task.
    """
    top = top_words(corpus_counts, corpus_top).select("word")
    rest = group_counts.join(top, "word", "left_anti")
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc("word"))
    ranked = rest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, "rank", "word", "count")


def distinctive_by(reviews: DataFrame, group: str, k: int = GROUP_TOP, corpus_top: int = CORPUS_TOP) -> DataFrame:
    """Distinctive words per ``group`` (product_id or product_category) over all reviews.

    Token counts per (group, word) are computed once; the corpus counts are
    summed from them, which is cheaper than recounting every token.
    """
    per_group = group_word_counts(reviews, group)
    corpus = per_group.groupBy("word").agg(F.sum("count").alias("count"))
    return distinctive_words(per_group, corpus, group, k, corpus_top)


def distinctive_for_product(reviews: DataFrame, product_id: str, k: int = GROUP_TOP, corpus_top: int = CORPUS_TOP) -> DataFrame:
    """One product's distinctive words; only that product's tokens are counted per group."""
    corpus = word_counts(reviews)
    mine = group_word_counts(reviews.where(F.col("product_id") == product_id), "product_id")
    return distinctive_words(mine, corpus, "product_id", k, corpus_top)


def distinctive_coverage(by_product: DataFrame, by_category: DataFrame) -> DataFrame:
    """Number of distinctive words each product and category received."""
    p = by_product.groupBy(F.col("product_id").alias("group_key")).agg(F.count(F.lit(1)).alias("words"))
    c = by_category.groupBy(F.col("product_category").alias("group_key")).agg(F.count(F.lit(1)).alias("words"))
    out = p.select(F.lit("product").alias("level"), "group_key", "words").unionByName(
        c.select(F.lit("category").alias("level"), "group_key", "words")
    )
    return out.orderBy("words", "level", "group_key")


def ids_per_product(reviews: DataFrame) -> DataFrame:
    """All review ids of each product, sorted, repeated rows kept, and their number."""
    return reviews.groupBy("product_id").agg(
        F.sort_array(F.collect_list("review_id")).alias("review_id_arr"), F.count(F.lit(1)).alias("reviews")
    )


def _seeded_hash(seed: int, *cols: Column) -> Column:
    """A non-negative 63-bit hash of ``cols`` under ``seed``."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def negative_samples(reviews: DataFrame, seed: int = 1, k: int = NEGATIVES) -> DataFrame:
    """For each product: its sorted review ids and ``min(k, m)`` distinct review ids of other products.

    No product's candidate set is ever built.  The distinct review ids are
    numbered ``0..N-1`` so that each product's ids fill one contiguous block
    ``[start, start + n)``; the other ``m = N - n`` ids are then the indices
    following the block, modulo ``N``.  That range is cut into ``min(k, m)``
    equal slices and one index is drawn from each slice by a seeded hash of
    (product, slice), so the draws are distinct, never the product's own, and
    fixed by the seed and the table alone.  The picks are resolved with an
    equi-join on the index.

    Numbering is skew-safe: a product's ids are split into ``ID_SALTS``
    salted sub-blocks numbered in parallel, and block offsets come from a
    two-level prefix sum (per product-hash bucket, then across buckets), so
    no step puts a hot product's ids, or all products, into one task.
    """
    ids = reviews.select("product_id", "review_id").distinct()
    ids = ids.withColumn("_salt", F.pmod(F.xxhash64("review_id"), F.lit(ID_SALTS)))
    ids = ids.withColumn("_bucket", F.pmod(F.xxhash64("product_id"), F.lit(OFFSET_BUCKETS)))

    # Sizes of (product, salt) sub-blocks, and their offsets in (bucket, product, salt) order.
    blocks = ids.groupBy("_bucket", "product_id", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    in_bucket = Window.partitionBy("_bucket").orderBy("product_id", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off_in_bucket", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    bucket_sizes = blocks.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    # At most OFFSET_BUCKETS rows: single-partition windows over them are cheap,
    # and the result is small enough by construction to broadcast.
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bucket_offsets = bucket_sizes.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(across), F.lit(0)).alias("_bucket_off"),
        F.sum("_bn").over(everything).alias("_total"),
    )
    blocks = blocks.join(F.broadcast(bucket_offsets), "_bucket").withColumn(
        "_block_off", F.col("_bucket_off") + F.col("_off_in_bucket")
    )

    # Number ids inside each sub-block (parallel over salts), giving global indices.
    in_block = Window.partitionBy("product_id", "_salt").orderBy("review_id")
    numbered = ids.join(blocks.select("product_id", "_salt", "_block_off"), ["product_id", "_salt"]).select(
        "review_id", (F.col("_block_off") + F.row_number().over(in_block) - 1).alias("_idx")
    )

    # Each product's block start and size.
    products = blocks.groupBy("product_id").agg(
        F.min("_block_off").alias("_start"), F.sum("_n").alias("_size"), F.max("_total").alias("_total")
    )
    m = F.col("_total") - F.col("_size")
    picks = products.select("product_id", "_start", "_size", "_total", F.least(F.lit(k), m).alias("_k"))
    picks = picks.where(F.col("_k") > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_k").cast("bigint") - 1)).alias("_j")
    )
    m = F.col("_total") - F.col("_size")
    lo = F.floor(F.col("_j") * m / F.col("_k")).cast("bigint")
    hi = F.floor((F.col("_j") + 1) * m / F.col("_k")).cast("bigint")
    offset = lo + F.pmod(_seeded_hash(seed, F.col("product_id"), F.col("_j")), hi - lo)
    picks = picks.select("product_id", F.pmod(F.col("_start") + F.col("_size") + offset, F.col("_total")).alias("_idx"))
    drawn = picks.join(numbered, "_idx").groupBy("product_id").agg(
        F.sort_array(F.collect_list("review_id")).alias("irr_review_id_arr")
    )

    own = ids_per_product(reviews).select("product_id", "review_id_arr")
    out = own.join(drawn, "product_id", "left")
    return out.select(
        "product_id",
        "review_id_arr",
        F.coalesce(F.col("irr_review_id_arr"), F.array().cast("array<string>")).alias("irr_review_id_arr"),
    )
