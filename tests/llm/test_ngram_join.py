"""Near duplicates against all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest
from tests.llm.rows import ODD_TEXTS, by_id, documents

from emberlake.llm import ngram_join
from emberlake.llm.hashing import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, width):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def plain_components(texts, width, percent):
    """Smallest reachable id and set size for each id, over all pairs that share a shingle."""
    sets = {d: plain_set(t, width) for d, t in texts.items()}
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, s in sets.items():
        for b in {d for x in s for d in holders[x] if d > a and find(d) != find(a)}:
            if 100 * len(s & sets[b]) >= percent * len(s | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def made_up_texts():
    """Random words with copies changed in a few places, so that similarities lie around the threshold."""
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for length in (8, 19, 20, 40, 150, 700):
        base = [f"w{rng.randrange(500)}" for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words + ["tail"] * rng.randrange(3)))
    return texts


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 70)])
def test_components_match_all_pairs(spark, width, percent):
    texts = made_up_texts()
    found = by_id(ngram_join.near_duplicates(documents(spark, texts), width, percent))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == plain_components(dict(enumerate(texts)), width, percent)


def test_components_of_a_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = {d: r["text"] for d, r in by_id(spark.read.parquet(f"{folder}/documents.parquet")).items()}
    found = by_id(ngram_join.document_components(spark, folder))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == plain_components(texts, 3, 90)


@pytest.mark.parametrize("rows,shingles", [(4, 10**6), (1024, 300)])
def test_large_cluster_is_split_into_blocks(spark, monkeypatch, rows, shingles):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", shingles)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(0, 100, 9)] + [" ".join(base)]
    found = by_id(ngram_join.near_duplicates(documents(spark, texts), 3, 90))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == plain_components(dict(enumerate(texts)), 3, 90)


def test_near_copies_around_a_shared_passage(spark):
    # Made up for the test: short texts that share most words, and pairs among them at the threshold.
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(46)]
    texts = []
    for i in range(1500):
        own = [f"o{i}x{k}" for k in range(12)]
        texts += [" ".join(passage + own), " ".join(passage + own[:9] + [f"n{i}x{k}" for k in range(3)])]
    rng.shuffle(texts)
    found = by_id(ngram_join.near_duplicates(documents(spark, texts), 1, 90))
    pairs = {}
    for i, text in enumerate(texts):
        pairs.setdefault(text.split()[46], []).append(found[i]["component_id"])
    assert all(a == b for a, b in pairs.values())


def test_rows_without_id_and_empty_table(spark):
    table = documents(spark, [(None, "a b c d e f"), (None, "other words here now"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)])
    rows = sorted(((r["doc_id"], r["component_id"]) for r in ngram_join.near_duplicates(table).collect()), key=repr)
    assert rows == [(7, 7), (7, 7), (None, 7), (None, None), (None, None)]
    assert ngram_join.near_duplicates(table.limit(0)).count() == 0
    kept = ngram_join.one_of_each(table)
    assert kept.columns == table.columns


def test_shingles_of_long_texts_do_not_depend_on_buffers():
    text = " ".join(f"word{i}" for i in range(300_000)).encode()
    shingles, bounds = shingle_sets([b"x y", text, text[:50]], 3)
    assert np.diff(bounds).tolist() == [1, 299_998, len(plain_set(text[:50].decode(), 3))]


def test_sets_at_the_threshold_are_not_taken_for_unlike():
    """Many random pairs that just reach the threshold pass both tests that come before the comparison."""
    rng = np.random.default_rng(8)
    for percent, size in ((80, 45), (90, 200), (80, 900)):
        differing = 2 * size * (100 - percent) // (100 + percent) // 2
        for _ in range(300):
            pool = np.sort(rng.integers(0, 2**64 - 1, size + differing, dtype=np.uint64))
            own = rng.permutation(size + differing)[: 2 * differing]
            pair = [np.delete(pool, own[:differing]), np.delete(pool, own[differing:])]
            bounds = np.array([0, size, 2 * size])
            mark, owner = ngram_join.signatures(np.concatenate(pair), bounds, percent)
            assert set(mark[owner == 0]) & set(mark[owner == 1])
            drawn = ngram_join.pd.Series(ngram_join.sketches(np.concatenate(pair), bounds))
            assert ngram_join.possible_links(drawn, percent).all()
