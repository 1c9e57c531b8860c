"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

import pytest

from emberlake.llm import phrases
from emberlake.llm.phrases import collocations, document_phrases
from tests.llm.rows import ODD_TEXTS, documents


def plain_collocations(rows, least=30, top=2000):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                longer[part] = max(longer[part], a)
    found = []
    for (lang, *words), a in frequent.items():
        if 100 * longer[(lang, *words)] < 80 * a:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((2000000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.add((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_of_a_table(spark, data_root, folder):
    table = spark.read.parquet(str(data_root / folder / "documents.parquet")).select("text", "lang")
    found = document_phrases(spark, str(data_root / folder)).collect()
    assert found and {tuple(r) for r in found} == plain_collocations([tuple(r) for r in table.collect()])
    assert len(set(found)) == len(found)


@pytest.mark.parametrize("bits", [26, 9])
def test_small_tables_and_odd_texts(spark, monkeypatch, bits):
    """With few bits, many phrases share one, and the result stays the same."""
    monkeypatch.setattr(phrases, "TABLE_BITS", bits)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 300)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["New", "york", "city", "HALL", "é", "a.b", "x,", "\t", "🙂", "in\nthe"], [9, 9, 9, 5, 3, 1, 1, 1, 2, 1], k=60)) for _ in range(120)]
    texts += [*ODD_TEXTS, "word. " * 50]
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    found = collocations(documents(spark, texts, langs=langs).repartition(5), least=12, top=25).collect()
    assert {tuple(r) for r in found} == plain_collocations(list(zip(texts, langs)), least=12, top=25)


def test_rows_for_texts_follow_the_number_of_phrases(spark, monkeypatch):
    """Many chunks hold the same phrases, but each phrase is read from one of them."""
    monkeypatch.setattr(phrases, "TEXT_BYTES", 300)
    made, named = spark.sparkContext.accumulator(0), phrases._named

    def counting(*args):
        texts = named(*args)

        def counted(batches):
            for batch in texts(batches):
                made.add(batch.num_rows)
                yield batch

        return counted

    monkeypatch.setattr(phrases, "_named", counting)
    found, _ = phrases.frequent_phrases(documents(spark, ["one two three four five six"] * 400).repartition(4), least=30, longest=4)
    assert {(r.phrase, r.f) for r in found.collect()} >= {("one", 400), ("three four five six", 400)}
    assert found.count() == 18 and made.value < 2 * 18


def test_tables_without_phrases(spark):
    assert collocations(documents(spark, ["a"]).limit(0)).collect() == []
    assert collocations(documents(spark, [None, "", "a b c"])).collect() == []
