"""Near-duplicate vectors against all pairs."""

import numpy as np
from emberlake.llm import vector_dedup


def plain_links(rows, threshold):
    """Number of links and smallest reachable id of each vector, over all pairs."""
    ids = [r[0] for r in rows]
    linked = np.zeros((len(rows), len(rows)), dtype=bool)
    good = [
        i for i, (_, v, label) in enumerate(rows)
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)
    ]
    units = np.array([np.array(rows[i][1], dtype=float) / np.linalg.norm(rows[i][1]) for i in good])
    labels = np.array([rows[i][2] for i in good])
    linked[np.ix_(good, good)] = (units @ units.T >= threshold) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    label = vector_dedup.connected_rows(linked)
    smallest = {k: min(ids[i] for i in np.flatnonzero(label == k)) for k in set(label)}
    return {d: (int(linked[i].sum()), smallest[label[i]]) for i, d in enumerate(ids)}


def answers(frame):
    rows = frame.collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows if r["vec_id"] is not None)
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}


def test_links_of_a_table(spark, data_root):
    folder = str(data_root / "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    assert answers(vector_dedup.embedding_duplicates(spark, folder)) == plain_links([tuple(r) for r in table.collect()], 0.98)


def test_odd_vectors_and_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    center = rng.normal(size=8)
    vectors = [(center + 0.05 * rng.normal(size=8)).tolist() for _ in range(100)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7], [1e-200] * 8, [1e200] * 8]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *vectors[:5], *odd])]
    rows += [(1000, vectors[0], None), (1001, vectors[0], 2), (1002, [1.0] * 9, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    want = plain_links([r for r in rows if not (r[1] and len(r[1]) == 9 or r[0] in (111, 112))], 0.98)
    found = answers(vector_dedup.near_vectors(table))
    assert {d: found[d] for d in want} == want
    assert found[1002] == (0, 1002) and found[111] == (1, 111) and found[112] == (1, 111)
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0
    nameless = vector_dedup.near_vectors(spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int"))
    assert answers(nameless) == {None: (0, None), 3: (0, 3)}


def test_pairs_in_a_label_much_larger_than_the_window(spark):
    rng = np.random.default_rng(5)
    common = np.eye(32)[0] * 3  # the typical cosine of two vectors is 0.9
    vectors = common + rng.normal(size=(3000, 32)) / np.sqrt(32)
    near = vectors[:300] + 0.4 * rng.normal(size=(300, 32)) / np.sqrt(32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*vectors, *near])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    want = {d for d, (n, _) in plain_links(rows, 0.98).items() if n}
    found = {d for d, (n, _) in answers(vector_dedup.near_vectors(table, window=64)).items() if n}
    assert len(want) > 300 and found <= want and len(found) >= 0.98 * len(want)
