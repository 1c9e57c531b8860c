"""Language identification of texts that may mix languages.

A word's letters first say which script it is in, and only languages written in
that script are candidates.  Its character trigrams then give each candidate a
score.  A Viterbi pass over the words finds the most likely sequence of
languages, where every switch costs a penalty, so single odd words do not break
a span.  The document's language is the one that labels most of its letters.

The model is a table of trigram log-probabilities in a fixed number of buckets,
counted by Spark over labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.tables import read_table

#: First code points of script blocks, each reaching to the next; the names repeat where blocks interleave.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_OF = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], dtype=np.uint8)

#: Buckets of the trigram table.
BUCKETS = 1 << 16
#: Log-probability that a switch of language must make up for.
SWITCH_PENALTY = 12.0
#: A script belongs to a language that writes at least this share of its letters in it.
SCRIPT_SHARE = 0.02
#: Labelled documents to learn from, per language; the sample is spread evenly over the table.
SAMPLE_PER_LANGUAGE = 4000
#: Characters handled at once; longer texts are scored in parts and decoded as one.
CHARS_AT_ONCE = 1_000_000

_LETTERS = np.zeros(0x110000, dtype=bool)


def _letter_table() -> np.ndarray:
    if not _LETTERS[97]:
        _LETTERS[:] = [chr(c).isalpha() for c in range(0x110000)]
    return _LETTERS


@dataclass(frozen=True)
class Words:
    """The words of some texts: trigram buckets of all letters, and the bounds of words and texts."""

    buckets: np.ndarray  # [letters]
    starts: np.ndarray  # [words] first letter
    sizes: np.ndarray  # [words] letters
    scripts: np.ndarray  # [words]
    text_of: np.ndarray  # [words]


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters, lower-cased; trigrams see the borders of their word."""
    codes = np.frombuffer(" ".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letter_table()[codes]
    at = np.flatnonzero(letter)
    padded = np.where(letter, codes, 0).astype(np.uint64)
    mixed = padded[at - 1] * np.uint64(0x9E3779B97F4A7C15) + padded[at] * np.uint64(0xC2B2AE3D27D4EB4F) + padded[at + 1] * np.uint64(0x165667B19E3779F9)
    buckets = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64) % BUCKETS
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    sizes = np.diff(starts, append=len(at))
    scripts = _SCRIPT_OF[np.searchsorted(_STARTS, codes[at[starts]], side="right") - 1]
    # Lower-casing may lengthen a text, so lengths are taken after it.
    ends = np.cumsum([1, *[len(t.lower()) + 1 for t in texts]])
    return Words(buckets, starts, sizes, scripts, np.searchsorted(ends, at[starts], side="right") - 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    scores: np.ndarray  # [buckets, languages] log-probabilities
    candidates: np.ndarray  # [scripts, languages]

    @classmethod
    def learn(cls, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
        """Count trigrams over at most ``per_language`` documents of each language in ``text, lang``.

        The driver receives one number per language and bucket, whatever the
        size of the table.
        """
        known = labelled.where("lang is not null and text is not null")
        share = {r["lang"]: min(1.0, per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
        names = sorted(share)
        if not names:
            return cls((), np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPT_NAMES), 0), dtype=bool))
        part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
        wanted = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(names), BUCKETS + len(SCRIPT_NAMES)), dtype=np.int64)
            for batch in batches:
                for lang, rows in batch.groupby("lang"):
                    for texts in _parts(rows["text"].tolist()):
                        words = words_of(texts)
                        total[names.index(lang), :BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                        total[names.index(lang), BUCKETS:] += np.bincount(
                            words.scripts, words.sizes, minlength=len(SCRIPT_NAMES)
                        ).astype(np.int64)
            lang, slot = np.nonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slot, "n": total[lang, slot]})

        counts = known.where(part < wanted).select("lang", "text").mapInPandas(counted, "lang int, slot int, n long")
        table = np.zeros((len(names), BUCKETS + len(SCRIPT_NAMES)))
        rows = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
        table[rows["lang"], rows["slot"]] = rows["n"]
        trigrams, scripts = table[:, :BUCKETS], table[:, BUCKETS:]
        scores = np.log((trigrams + 0.05) / (trigrams.sum(1, keepdims=True) + 0.05 * BUCKETS))
        return cls(tuple(names), scores.T.astype(np.float32).copy(), (scripts >= SCRIPT_SHARE * scripts.sum(1, keepdims=True)).T & (scripts.T > 0))

    def word_scores(self, words: Words) -> np.ndarray:
        """[words, languages]: summed trigram scores, relative to the best candidate."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        sums = np.add.reduceat(self.scores[words.buckets], words.starts, axis=0)
        fits = self.candidates[words.scripts]
        fits = fits | ~fits.any(1, keepdims=True)  # an unknown script excludes nobody
        sums = np.where(fits, sums, sums.min(1, keepdims=True) - 2 * SWITCH_PENALTY)
        return sums - sums.max(1, keepdims=True)


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Lists of bounded length in characters; a longer text is cut at a space."""
    part, held = [], 0
    for text in texts:
        while len(text) > CHARS_AT_ONCE:
            cut = text.rfind(" ", 1, CHARS_AT_ONCE) if " " in text[1:CHARS_AT_ONCE] else CHARS_AT_ONCE
            yield [text[:cut]]
            text = text[cut:]
        part.append(text)
        held += len(text)
        if held >= CHARS_AT_ONCE:
            yield part
            part, held = [], 0
    yield part


def viterbi(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, where every change between neighbours costs ``penalty``."""
    n, k = scores.shape
    switched = np.zeros((n, k), dtype=bool)
    source = np.zeros(n, dtype=np.int64)
    best = scores[0].astype(np.float64)
    for i in range(1, n):
        source[i] = best.argmax()
        jump = best[source[i]] - penalty
        switched[i] = best < jump
        best = np.maximum(best, jump) + scores[i]
    path = np.empty(n, dtype=np.int64)
    path[-1] = best.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = source[i] if switched[i, path[i]] else path[i]
    return path


def single_language(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> int | None:
    """The language that the Viterbi pass would give every word, where that is plain.

    If every stretch of words favours another language by less than half the
    penalty, no sequence with switches can win: two stretches of other languages
    may share a single switch.
    """
    main = int(scores.sum(0).argmax())
    gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [main]]]), axis=0)
    rise = (gain - np.minimum.accumulate(gain, axis=0)).max(0)
    return main if (rise < penalty / 2).all() else None


def _label(model: LanguageModel, scores: np.ndarray, sizes: np.ndarray) -> tuple[str, float, str]:
    """Language, share of letters in it, and spans as ``language:words`` in order."""
    main = single_language(scores)
    if main is not None:
        return model.languages[main], 1.0, f"{model.languages[main]}:{len(sizes)}"
    path = viterbi(scores)
    letters = np.bincount(path, sizes, minlength=len(model.languages))
    cuts = np.flatnonzero(np.diff(path, prepend=-1))
    spans = ",".join(f"{model.languages[path[c]]}:{n}" for c, n in zip(cuts, np.diff(cuts, append=len(path))))
    return model.languages[int(letters.argmax())], float(letters.max() / letters.sum()), spans


def languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The document's columns with ``lang_pred, lang_score, lang_spans``.

    Null texts, texts without a letter, and all texts under an empty model get
    ``und`` with score 0.  Only the text is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, [("und", 0.0, "")] * len(texts)
        batch: list[int] = []
        held = 0

        def flush() -> None:
            if not batch or not own.languages:
                return
            group = [texts.iloc[i] for i in batch]
            if len(batch) == 1:  # may be very long: score it in parts
                parts = [words_of(p) for p in _parts(group)]
                scores = np.vstack([own.word_scores(w) for w in parts])
                sizes = np.concatenate([w.sizes for w in parts])
                text_of = np.zeros(len(sizes), dtype=np.int64)
            else:
                words = words_of(group)
                scores, sizes, text_of = own.word_scores(words), words.sizes, words.text_of
            bounds = np.searchsorted(text_of, np.arange(len(batch) + 1))
            for i, a, b in zip(batch, bounds[:-1], bounds[1:]):
                if b > a:
                    rows[i] = _label(own, scores[a:b], sizes[a:b])

        for i, text in enumerate(texts):
            if not text:
                continue
            if held + len(text) > CHARS_AT_ONCE:
                flush()
                batch, held = [], 0
            batch.append(i)
            held += len(text)
        flush()
        return pd.DataFrame(rows, columns=["lang_pred", "lang_score", "lang_spans"])

    found = F.pandas_udf(predicted, "lang_pred string, lang_score double, lang_spans string")
    return documents.select(F.struct("*").alias("document"), found(F.col("text")).alias("found"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id; the model never learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language could be told; texts without letters go.

    An empty model tells no language, so then every text with a letter stays.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return languages(documents, model).where("found.lang_pred != 'und'").select("document.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from the others."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.learn(documents.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    rows = documents.select("doc_id", "text")
    return languages(rows, model).select(
        "document.doc_id",
        held_out(F.col("document.doc_id")).alias("held_out"),
        "found.lang_pred",
        F.col("found.lang_score").alias("score"),
        F.col("found.lang_spans").alias("spans"),
    )
