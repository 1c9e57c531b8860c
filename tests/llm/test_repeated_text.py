"""Repeated byte strings against a count of every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tests.llm.rows import ODD_TEXTS, by_id, documents

from emberlake.llm import repeated_text, suffix_runs


def plain_cut(texts, length):
    """For each text, its remaining bytes and the number of removed runs."""
    data = {d: (t or "").encode() for d, t in texts.items()}
    count = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[d] = (bytes(x for x, g in zip(b, gone) if not g), runs)
    return out


def check(spark, texts, length):
    found = by_id(repeated_text.without_repeats(documents(spark, texts), length))
    want = plain_cut(dict(enumerate(texts)), length)
    for d, r in found.items():
        assert (bytes(r["kept"]), r["n_spans"]) == want[d], (d, r["n_bytes"], r["n_removed"], len(want[d][0]))
        assert r["n_removed"] == r["n_bytes"] - len(want[d][0])


def made_up_texts(length):
    """Random letters with passages of about ``length`` bytes placed again at random."""
    rng = random.Random(11)
    letters = lambda n: "".join(rng.choices("abcdefghé ", k=n))
    passages = [letters(rng.randrange(length // 2, 3 * length)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(passages)
            a, b = sorted(rng.randrange(len(passage) + 1) for _ in range(2))
            parts += [letters(rng.randrange(2 * length)), rng.choice([passage, passage[a:b], passage[a:], passage[:b]])]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("length", [400, 64])
def test_repeats_match_a_count_of_all_windows(spark, length):
    periodic = ["ab" * 900, "x" * 2000, ("line of text\n" * 90), "y" * length, "z" * (length + 1)]
    check(spark, [*ODD_TEXTS[:5], *ODD_TEXTS[6:], *made_up_texts(length), *periodic], length)


def test_parts_and_small_runs(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUFFER", 700)
    monkeypatch.setattr(repeated_text, "RUN", 7)
    texts = [t.encode() for t in made_up_texts(64)]
    whole = {(p[0], p[3]): (p[1], p[2], *s) for p, *s in zip(*_rows(texts))}
    monkeypatch.setattr(repeated_text, "BUFFER", 1_000_000)
    assert whole == {(p[0], p[3]): (p[1], p[2], *s) for p, *s in zip(*_rows(texts))}


def _rows(texts):
    columns, place = repeated_text.sampled_suffixes(texts, 64)
    return [place.tolist(), *[c.tolist() for c in columns]]


def test_repeats_of_a_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = {d: r["text"] for d, r in by_id(spark.read.parquet(f"{folder}/documents.parquet")).items()}
    want = plain_cut(texts, 400)
    for d, r in by_id(repeated_text.document_repeats(spark, folder)).items():
        assert (r["kept_sha256"], r["n_spans"]) == (hashlib.sha256(want[d][0]).hexdigest(), want[d][1])


def test_empty_table(spark):
    assert repeated_text.without_repeats(documents(spark, ["a"]).limit(0)).count() == 0


def test_merging_sorted_runs():
    rng = np.random.default_rng(2)
    runs = []
    for n in (0, 1, 50, 200, 7):
        columns = [rng.integers(0, 3, n).astype(kind) for kind in suffix_runs.SYMBOLS]
        order = np.lexsort(columns[::-1])
        columns = [c[order] for c in columns]
        decoded, shared, size = suffix_runs.decoded(coded := suffix_runs.front_coded(columns))
        assert size == len(coded) and all((a == b).all() for a, b in zip(decoded, columns))
        runs.append((decoded, shared))
    order, shared = suffix_runs.merged(runs)
    rows = list(zip(*[np.concatenate([r[0][k] for r in runs]).tolist() for k in range(suffix_runs.WIDTH)]))
    merged = [rows[i] for i in order]
    assert merged == sorted(rows)
    agree = [next((k for k in range(suffix_runs.WIDTH) if a[k] != b[k]), suffix_runs.WIDTH) for a, b in zip(merged, merged[1:])]
    assert shared.tolist() == [0, *agree]
