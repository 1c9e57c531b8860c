"""Best matches and hard negatives against all pairs."""

import numpy as np
import pytest

from emberlake.llm import vector_cells, vector_search
from emberlake.llm.hard_negatives import PartialIndex, hard_negatives
from emberlake.llm.vector_search import MetricPages, best_possible, distances, nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score string, `group` string"


def usable(rows, labelled=False):
    """Whole-number vectors of the rows that take part, filled up to one length."""
    good = {
        i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows
        if i is not None and v is not None and None not in v and np.isfinite(v).all() and not (labelled and label is None)
        and sum(float(np.floor(256 * x)) * float(np.floor(256 * x)) for x in v) < 2**62
    }
    size = max((len(v) for _, v in good.values()), default=0)
    return {i: (label, v + [0] * (size - len(v))) for i, (label, v) in good.items()}


def ranked(query, rows, choose):
    """All other rows whose label is chosen, as (-score, id), best first."""
    own = rows[query][1]
    return sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (label, v) in rows.items() if i != query and choose(label))


def plain_nearest(rows, k=5, every=50):
    rows = usable(rows)
    return {
        (q, n, i, -s) for q in rows if q % every == 0 for n, (s, i) in enumerate(ranked(q, rows, lambda label: True)[:k], 1)
    }


def plain_negatives(rows, every=50):
    rows = usable(rows, labelled=True)
    out = set()
    for a in rows:
        if a % every == 0:
            others = ranked(a, rows, lambda label: label != rows[a][0])
            for s, p in ranked(a, rows, lambda label: label == rows[a][0])[:5]:
                fit = [(i, -t) for t, i in others if 50 * -s <= 100 * -t <= 95 * -s]
                out |= {(a, p, n, i, -s, t) for n, (i, t) in enumerate(fit[:3], 1)}
    return out


def odd_rows():
    rng = np.random.default_rng(5)
    centre = rng.normal(size=6)
    rows = [(i, (centre * (i % 3) + 0.4 * rng.normal(size=6)).tolist(), int(rng.integers(0, 4))) for i in range(300)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(300, 420)]  # many ties
    rows += [(420, None, 1), (421, [], 1), (450, [0.0] * 6, 2), (422, [float("nan")] * 6, 1), (423, [float("inf")] * 6, 1)]
    rows += [(424, [None, 1.0], 1), (500, [1.0, 2.0], None), (550, [-3.0] * 7, 2), (600, [1e6] * 6, 1), (425, [1e200], 1), (-50, [1.0] * 6, 3)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("numbers", [2**21, 7 * 64])
def test_searches_equal_all_pairs(spark, monkeypatch, numbers):
    monkeypatch.setattr(vector_cells, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(vector_cells, "BLOCK_QUERIES", 2 if numbers < 1000 else 2**17)
    monkeypatch.setattr(vector_search, "PAGE", 16)
    rows = odd_rows()
    again = table(spark, [*rows, *rows[:60], (None, [1.0] * 6, 1)])
    assert {tuple(r) for r in nearest_vectors(again).collect()} == plain_nearest(rows)
    assert {tuple(r) for r in hard_negatives(again).collect()} == plain_negatives(rows)


def test_searches_of_few_rows(spark):
    empty = table(spark, []).limit(0)
    assert nearest_vectors(empty).collect() == [] and hard_negatives(empty).collect() == []
    alone = table(spark, [(0, [1.0], 1)])
    assert nearest_vectors(alone).collect() == [] and hard_negatives(alone).collect() == []
    two = table(spark, [(0, [1.0], 1), (3, [0.5], 1), (3, [0.75], 2)])
    assert [tuple(r) for r in nearest_vectors(two).collect()] in ([(0, 1, 3, 32768)], [(0, 1, 3, 49152)])


def test_bounds_hold_and_pages_are_whole():
    rng = np.random.default_rng(1)
    rows, queries = rng.integers(-99, 99, (3000, 5)), rng.integers(-99, 99, (40, 5))
    pages = MetricPages(np.arange(3000), rows)
    assert sorted(pages.ids) == list(range(3000)) and (pages.ends - pages.starts).max() <= vector_search.PAGE
    away = distances(queries, pages.routes)
    possible = best_possible(away, pages.near, pages.far, (queries**2).sum(1)[:, None], pages.square)
    for page, (start, end) in enumerate(zip(pages.starts, pages.ends)):
        assert ((queries @ pages.rows[start:end].T).max(1) <= possible[:, page]).all()


def test_partial_index_finds_all_pairs_above_each_level():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-99, 99, (500, 8)), rng.integers(-99, 99, (30, 8))
    index = PartialIndex(np.arange(500), np.zeros(500, np.int64), rows)
    scores = queries @ rows.T
    for level in (0.9, 0.5, 0.1, None):
        found = np.zeros(scores.shape, dtype=bool)
        for query, row, score in index.pairs(queries[:, index.order], level):
            assert (scores[query, row] == score).all()
            found[query, row] = True
        least = -np.inf if level is None else level * np.linalg.norm(queries, axis=1)[:, None] * index.longest
        assert found[scores >= least].all()


def test_whole_table(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in vector_search.embedding_neighbours(spark, folder).collect()} == plain_nearest(rows)
