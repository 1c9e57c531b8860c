"""Products related by the customers who reviewed both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Related products of each product.
RELATED = 5
# A customer who reviewed more products than this is busy: their pairs of products are never listed.
BUSY = 1000


def _both_ways(pairs: DataFrame, *values: str) -> DataFrame:
    ends = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.select(F.inline(ends), *values)


def also_reviewed(reviews: DataFrame, k: int = RELATED, busy: int = BUSY) -> DataFrame:
    """The ``k`` products most similar to each product: reviewers of both, divided by reviewers of either.

    Pairs of products are counted customer by customer, but a busy customer
    relates too many.  So products are grouped by the set of busy customers who reviewed them.
    Where two products share only busy customers, all products of one group share
    equally many with the other one, and those with the fewest reviewers are the most
    similar; the first ``k`` of a group (and one more, as a product isn't
    related to itself) are all that can be among the best.  The result is exact.
    """
    seen = reviews.select("product_id", "customer_id").where("product_id is not null and customer_id is not null").distinct()
    reviewers = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    busy_ones = seen.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy).select("customer_id")

    others = seen.join(busy_ones, "customer_id", "left_anti")
    pairs = others.withColumnRenamed("product_id", "a").join(others.withColumnRenamed("product_id", "b"), "customer_id").where("a < b")
    listed = _both_ways(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")), "shared")

    sets = seen.join(busy_ones, "customer_id").groupBy("product_id").agg(F.array_sort(F.collect_list("customer_id")).alias("customers"))
    groups = sets.groupBy("customers").agg(F.min("product_id").alias("group"))
    members = sets.join(groups, "customers").select("product_id", "group")
    of_group = groups.select("group", F.explode("customers").alias("customer_id"))
    alike = (
        of_group.join(of_group.withColumnRenamed("group", "other_group"), "customer_id")
        .groupBy("group", "other_group").agg(F.count(F.lit(1)).alias("busy_shared"))
    )
    fewest = Window.partitionBy("group").orderBy("n", "product_id")
    best = members.join(reviewers, "product_id").withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)
    by_group = (
        members.withColumnRenamed("product_id", "a").join(alike, "group")
        .join(best.select(F.col("group").alias("other_group"), F.col("product_id").alias("b")), "other_group")
        .where("a != b").select("a", "b", F.col("busy_shared").alias("shared"))
    )
    whole = (
        listed.join(members.select(F.col("product_id").alias("a"), "group"), "a", "left")
        .join(members.select(F.col("product_id").alias("b"), F.col("group").alias("other_group")), "b", "left")
        .join(alike, ["group", "other_group"], "left")
        .select("a", "b", (F.col("shared") + F.coalesce("busy_shared", F.lit(0))).alias("shared"))
    )
    related = whole.unionByName(by_group.join(listed, ["a", "b"], "left_anti"))

    either = F.col("n_a") + F.col("n_b") - F.col("shared")
    scored = (
        related.join(reviewers.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
        .join(reviewers.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
        .select(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "shared", (F.col("shared") / either).alias("similarity"))
    )
    first = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return scored.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select(
        "product_id", "rank", "other_product_id", "shared", "similarity"
    )
