"""Tokenization, top lists and negative samples."""

from pyspark.sql import functions as F

from emberlake.operators import reviews as R

SCHEMA = "review_id string, product_id string, product_category string, review_body string"


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("r1", "p", "c", " a  b"), ("r2", "p", "c", ""), ("r3", "p", "c", None), ("r4", "p", "c", "A\nb")], SCHEMA)
    counts = {r.word: r["count"] for r in R.word_counts(df).collect()}
    assert counts == {"": 3, "a": 1, "b": 1, "A\nb": 1}
    lines = sorted(r.value for r in R.count_lines(R.word_counts(df)).collect())
    assert "1\tA\\nb" in lines


def test_top_words_ties_by_token(spark):
    df = spark.createDataFrame([("r1", "p", "c", "b a c a b")], SCHEMA)
    got = [(r.rank, r.word) for r in R.top_words(R.word_counts(df), 2).collect()]
    assert got == [(1, "a"), (2, "b")]


def _reviews(spark, n_products=7, per=None):
    rows = []
    for p in range(n_products):
        for j in range((per or (lambda x: x + 1))(p)):
            rows.append((f"R{p:02d}{j:03d}", f"P{p}", "c", "x"))
    rows.append(rows[0])  # a repeated row
    return spark.createDataFrame(rows, SCHEMA)


def test_negative_samples_properties(spark):
    df = _reviews(spark)
    got = {r.product_id: r for r in R.negative_samples(df, seed=1).collect()}
    owners = {r.review_id: r.product_id for r in df.collect()}
    total = len(owners)
    for pid, row in got.items():
        own = set(row.review_id_arr)
        negs = row.irr_review_id_arr
        assert len(negs) == min(5, total - len(own))
        assert len(set(negs)) == len(negs)
        assert not own & set(negs)
        assert all(owners[n] != pid for n in negs)
    assert got["P0"].review_id_arr.count("R00000") == 2


def test_negative_samples_seeded_and_partition_free(spark):
    df = _reviews(spark)
    a = {r.product_id: r.irr_review_id_arr for r in R.negative_samples(df, seed=3).collect()}
    b = {r.product_id: r.irr_review_id_arr for r in R.negative_samples(df.repartition(4).orderBy(F.rand(1)), seed=3).collect()}
    c = {r.product_id: r.irr_review_id_arr for r in R.negative_samples(df, seed=4).collect()}
    assert a == b
    assert a != c


def test_negative_samples_single_product(spark):
    df = spark.createDataFrame([("r1", "P", "c", "x"), ("r2", "P", "c", "x")], SCHEMA)
    row = R.negative_samples(df).collect()[0]
    assert row.irr_review_id_arr == []


def test_review_dates(spark):
    df = spark.createDataFrame([("2023-02-30",), ("N/A",), ("",), ("2023/11/05",), (None,), ("2024-03-01",)], "d string")
    got = [r[0] for r in df.select(R.review_date(F.col("d"))).collect()]
    assert got[:5] == [None] * 5 and str(got[5]) == "2024-03-01"
