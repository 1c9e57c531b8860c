"""Data-quality checks on small made-up tables."""

from emberlake.operators import quality as Q


def test_table_check(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "c")], "user_id bigint, country string")
    got = {r.check: (r.passed, r.violations) for r in Q.table_check(df, ["user_id", "country", "sex"], expected_rows=5).collect()}
    assert got["present:sex"] == (False, 1)
    assert got["not_null:country"] == (False, 1)
    assert got["unique_key:user_id"] == (False, 3)
    assert got["row_count"] == (False, 1)
    assert got["present:user_id"] == (True, 0)


def test_key_check(spark):
    df = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 0, 2), ("t", None, 3)], "topic string, partition int, offset bigint")
    r = Q.key_check(df, "log", ["topic", "partition", "offset"]).collect()[0]
    assert (r.rows, r.null_keys, r.repeated_keys, r.passed) == (4, 1, 1, False)


def test_one_drifting_file_fails_the_schema_check(spark, tmp_path):
    path, day = str(tmp_path / "data"), "make_date(2024, 3, 1) AS day"
    expected = spark.sql(f"SELECT 1L AS id, 'x' AS name, {day}").schema
    for i in range(3):
        spark.sql(f"SELECT 1L AS id, 'x' AS name, {day}").write.mode("append").partitionBy("day").parquet(path)
    assert all(r["passed"] for r in Q.dataset_schema_check(spark, path, expected).collect())
    spark.sql(f"SELECT 1 AS id, 'new' AS extra, {day}").write.mode("append").partitionBy("day").parquet(path)
    found = {r["field"]: (r["found_type"], r["passed"]) for r in Q.dataset_schema_check(spark, path, expected).collect()}
    assert found == {"id": ("int", False), "name": (None, False), "day": ("date", True), "extra": ("string", False)}
    kept = Q.dataset_schema_check(spark, path, expected, ignored=("extra",)).collect()
    assert {r["field"] for r in kept} == {"id", "name", "day"}
