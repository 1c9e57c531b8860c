"""Exact copies, source mixing and packing against plain Python and round trips."""

import hashlib
import re
from collections import defaultdict

import pytest
from tests.llm.rows import ODD_TEXTS, by_id, documents

from emberlake.llm import exact_dedup, packing, source_mix

SPACE = re.compile(r"[\x20\x09-\x0D]")


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), min(g)[1] == d, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g}


def test_copies_of_odd_texts(spark):
    found = by_id(exact_dedup.exact_duplicates(documents(spark, ODD_TEXTS)))
    assert {d: tuple(r)[1:] for d, r in found.items()} == plain_copies(enumerate(ODD_TEXTS))


def test_copies_of_a_table(spark, data_root):
    texts = by_id(spark.read.parquet(str(data_root / "sf0.01/documents.parquet")))
    found = by_id(exact_dedup.document_copies(spark, str(data_root / "sf0.01")))
    assert {d: tuple(r)[1:] for d, r in found.items()} == plain_copies((d, r["text"]) for d, r in texts.items())


def test_one_copy_stays_with_its_columns(spark):
    table = documents(spark, [*ODD_TEXTS, (None, "same text"), (None, "only without id")])
    kept = exact_dedup.without_copies(table)
    assert kept.columns == table.columns
    assert sorted(SPACE.sub("", r["text"] or "") for r in kept.collect()) == sorted({SPACE.sub("", t or "") for t in [*ODD_TEXTS, "only without id"]})
    assert exact_dedup.exact_duplicates(table.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    table = documents(spark, [(1, "loaded twice"), (1, "loaded twice"), (1, "loaded  twice"), (2, "once"), (None, "no id"), (None, "no id")])
    kept = exact_dedup.without_copies(table)
    assert kept.columns == table.columns
    assert sorted(r["text"] for r in kept.collect()) == ["loaded  twice", "no id", "once"]


def test_targets_share_the_excess():
    sizes, weights = {"a": 10, "b": 100, "c": 0, None: 50}, {"a": 3.0, "b": 1.0, "c": 2.0, None: 3.0}
    targets = source_mix.shared_targets(sizes, weights, 240.0)
    assert targets == {"a": 20.0, "b": 120.0, "c": 0.0, None: 100.0}


def test_mix_reaches_targets_and_reruns_agree(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = source_mix.source_mix(spark, folder).collect()
    taken, target = defaultdict(int), {}
    source = {d: r["source"] for d, r in by_id(spark.read.parquet(f"{folder}/documents.parquet")).items()}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = source_mix.source_mix(spark, folder)
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in again.collect()}


def test_mix_of_odd_rows(spark):
    table = documents(spark, [*ODD_TEXTS, (None, "no id")], sources=[None, "a", "a", None] + ["b"] * 9)
    plan = source_mix.mix_plan(table).collect()
    assert len(plan) == len(ODD_TEXTS) + 1
    assert {r["size"] for r in plan if r["doc_id"] in (0, 1, 2)} == {0}
    mix = source_mix.mixed(table)
    assert mix.columns == table.columns and mix.count() >= 1
    assert source_mix.mix_plan(table.limit(0)).count() == 0 == source_mix.mixed(table.limit(0)).count()


def test_mix_interleaves_sources(spark):
    table = documents(spark, ["one two three"] * 60, sources=["a", "b"] * 30)
    first = [r["source"] for r in source_mix.mixed(table).coalesce(1).take(20)]
    assert 4 <= first.count("a") <= 18 and 2 <= first.count("b")


def test_packing_keeps_every_text(spark):
    texts = [*ODD_TEXTS, "x\n" * 9000, " lead " + "y " * 700]
    table = documents(spark, texts)
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.packed_sequences(table, chunk_chars=40_000).collect():
        pieces[r["doc_id"]].append((r["piece"], r["text"]))
        sequences[r["sequence_id"]].append(r)
        assert r["n_words"] == len(re.findall(packing.WORD, r["text"]))
    assert {d: "".join(t for _, t in sorted(p)) for d, p in pieces.items()} == {i: t for i, t in enumerate(texts) if t and SPACE.sub("", t)}
    for rows in sequences.values():
        used = sum(r["n_words"] for r in rows)
        assert {r["n_used"] for r in rows} == {used}
        assert {r["length"] for r in rows} == {min(n for n in packing.LENGTHS if n >= used)}
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert packing.packed_sequences(table.limit(0)).count() == 0


def test_best_fit_fills_sequences():
    place, lengths = packing.pack([300, 200, 700, 324, 500, 12], (512, 1024))
    used = defaultdict(int)
    for size, sequence in zip([300, 200, 700, 324, 500, 12], place):
        used[sequence] += size
    assert sum(lengths) == 2048 and all(used[s] <= lengths[s] for s in used)
