"""Related products against all pairs of products, with customers who reviewed very many."""

import random
from itertools import combinations

import pytest

from emberlake.operators import related


def all_pairs(rows, k):
    customers = {}
    for product, customer in rows:
        if product is not None and customer is not None:
            customers.setdefault(product, set()).add(customer)
    found = {product: [] for product in customers}
    for a, b in combinations(customers, 2):
        shared = len(customers[a] & customers[b])
        if shared:
            similarity = shared / len(customers[a] | customers[b])
            found[a].append((-similarity, b, shared))
            found[b].append((-similarity, a, shared))
    return {(p, rank, b, shared, -s) for p, others in found.items() for rank, (s, b, shared) in enumerate(sorted(others)[:k], 1)}


@pytest.mark.parametrize("busy", [0, 3, 12, 1000])
def test_busy_customers_count_in_full(spark, busy):
    rng = random.Random(busy)
    rows = [(f"p{rng.randrange(60)}", f"c{rng.randrange(40)}") for _ in range(120)]
    rows += [(f"p{i}", "everything") for i in range(50)] + [(f"p{i}", "half") for i in range(0, 60, 2)]
    rows += [*rows[:20], ("alone", "nobody else"), (None, "half"), ("p1", None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "product_id string, customer_id string, n string")
    assert {tuple(r) for r in related.also_reviewed(table, 4, busy).collect()} == all_pairs(rows, 4)


def test_no_reviews(spark):
    assert related.also_reviewed(spark.createDataFrame([], "product_id string, customer_id string")).count() == 0
