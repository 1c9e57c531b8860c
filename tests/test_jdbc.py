"""Key ranges of parallel table reads, and the queries sent to the database, tried out in DuckDB."""

from types import SimpleNamespace

import duckdb
import pytest

from emberlake.sources import jdbc


class TableReader:
    """Answers ``spark.read.jdbc`` from a DuckDB connection."""

    def __init__(self, connection):
        self.connection = connection

    def jdbc(self, url, table, predicates=None, properties=None):
        asked = [f"SELECT * FROM {table} WHERE {p}" for p in predicates] if predicates else [f"SELECT * FROM {table}"]
        parts = [self.connection.sql(query).fetchall() for query in asked]
        return SimpleNamespace(collect=lambda: [row for part in parts for row in part], parts=parts)


@pytest.mark.parametrize("keys", ["range(0, 100000)", "range(0, 1000000, 50)", "range(-5, 5)"])
def test_ranges_hold_equal_numbers_of_rows(keys):
    """Most keys are dense, a few lie far away, and two are null."""
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE users AS SELECT range AS id FROM {keys} UNION ALL SELECT 10000000 + range FROM range(5) UNION ALL SELECT NULL FROM range(2)")
    spark = SimpleNamespace(read=TableReader(connection))
    found = jdbc.read_table(spark, "url", "users", "id", 4)
    assert sorted(found.collect(), key=str) == sorted(connection.sql("SELECT * FROM users").fetchall(), key=str)
    total = len(found.collect())
    assert len(found.parts) <= 4
    histogram = jdbc.key_histogram(spark, "url", "users", "id")
    assert max(map(len, found.parts)) <= total / 4 + max(n for _, n in histogram) + 2


def test_empty_table_has_no_rows():
    connection = duckdb.connect()
    connection.sql("CREATE TABLE users (id BIGINT)")
    assert jdbc.read_table(SimpleNamespace(read=TableReader(connection)), "url", "users", "id", 4).collect() == []
