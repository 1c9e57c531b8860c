"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

Counting all word sequences of a corpus would take far more room than its text,
as most occur once or twice.  A phrase can only be frequent if the phrases
without its first and without its last word are.  So the corpus is dealt to
shards, which are scanned in turn, again and again.  As soon as both parts of a
phrase have reached the threshold, the phrase is counted too, from the next shard on and
until every shard has been seen once since.  Short and long phrases are thus
counted in the same scans.

Which phrases have reached the threshold is kept in a bit table of fixed size.  Two phrases
may share a bit, so some phrases are counted needlessly, but none is missed.
What a phrase's cycle is follows from the tables alone: a shard counts it if its
parts are marked now, but weren't when the shard was scanned last.

The scans work on 64-bit fingerprints.  A phrase is counted in every shard exactly once, so
its count is complete, and one place that holds it, a small part of the corpus, is kept with it.
At last, each frequent phrase is read from that place only, so the rows made for
the texts of phrases follow the number of phrases rather than that of their occurrences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed
from emberlake.llm.hashing import BUFFER, RangeHash, mixed
from emberlake.session import run_dir
from emberlake.tables import read_table

#: Shards of the corpus.
SHARDS = 3
#: Bits of the table of frequent phrases, as a power of two.
TABLE_BITS = 26
#: Bytes of text handled at once, or one text if it is longer.
TEXT_BYTES = 4_000_000
#: Places of each shard, as a power of two.  Few of them take little room in the rows of counts.
PLACE_BITS = 6
#: Spreads the places over the bits of a fingerprint; small enough for products in 63 bits.
SPREAD = 0x9E3779B97F4A7

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
_SEPARATOR = _BREAK | np.isin(np.arange(256), list(BLANKS))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def folded(texts: list[str | None]) -> np.ndarray:
    """The texts' bytes one after another, A-Z lower-cased, with a break after each text."""
    joined = b"".join((text or "").encode("utf-8", "surrogatepass") + b"\n" for text in texts)
    return _FOLD[np.frombuffer(joined, dtype=np.uint8)]


def words(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, start and end of every word.  The lowest bit of a fingerprint tells whether the word begins a piece."""
    marks, starts, ends, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(buffer):
        stop = min(at + BUFFER, len(buffer))
        while stop < len(buffer) and not _SEPARATOR[buffer[stop]]:
            stop += 1
        part = buffer[at:stop]
        edges = np.flatnonzero(np.diff(_SEPARATOR[part], prepend=True, append=True))
        marks.append(RangeHash(part).of(edges[::2], edges[1::2]))
        starts.append(edges[::2] + at)
        ends.append(edges[1::2] + at)
        at = stop
    mark, start, end = np.concatenate(marks), np.concatenate(starts), np.concatenate(ends)
    piece = np.cumsum(_BREAK[buffer])[start]
    first = np.diff(piece, prepend=-1) > 0
    return mark & ~np.uint64(1) | first.astype(np.uint64), start, end


def phrase_keys(marks: np.ndarray, language: str, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: a fingerprint of the phrase from each word on, and whether it ends within the piece."""
    word, first = marks >> np.uint64(1), (marks & np.uint64(1)).astype(bool)
    tag = RangeHash(np.frombuffer(language.encode("utf-8", "surrogatepass"), dtype=np.uint8))
    tag = tag.of(np.array([0]), np.array([len(language.encode("utf-8", "surrogatepass"))]))
    keys, whole = mixed(word + tag), np.ones(len(word), dtype=bool)
    yield keys, whole
    for size in range(1, longest):
        keys, whole = keys.copy(), whole.copy()
        n = max(0, len(word) - size)
        keys[:n] = mixed(keys[:n] * np.uint64(3) + word[size:])
        whole[:n] &= ~first[size:]
        whole[n:] = False
        yield keys, whole


def _is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(len(table) * 8 - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def _parts_marked(table: np.ndarray, keys: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether the phrases one word longer have both their parts in the table."""
    marked = _is_marked(table, keys) & whole
    return marked & np.append(marked[1:], False)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for language, rows in batch.to_pandas().groupby("lang"):
            held, size = [], 0
            for text in rows["text"]:
                if held and size + len(text or "") > TEXT_BYTES:
                    yield language, folded(held)
                    held, size = [], 0
                held.append(text)
                size += len(text or "")
            yield language, folded(held)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    turn = task.partitionId() if task else 0
    rng = np.random.default_rng(turn)
    for language, buffer in _by_language(batches):
        turn += 1
        starts = np.count_nonzero(np.diff(_SEPARATOR[buffer].view(np.int8), prepend=1) < 0)
        yield pa.record_batch(
            {
                "lang": pa.array([language]),
                "text": pa.array([buffer.tobytes()], type=pa.binary()),
                "n": pa.array([starts], type=pa.int64()),
                "place": pa.array([rng.integers(2**PLACE_BITS)], type=pa.int32()),
                "shard": pa.array([turn % SHARDS], type=pa.int32()),
            }
        )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, int]]:
    for batch in batches:
        for language, text, place in zip(batch.column("lang").to_pylist(), batch.column("text"), batch.column("place").to_pylist()):
            yield language, np.frombuffer(text.as_buffer(), dtype=np.uint8), place


def _packed(table: np.ndarray) -> bytes:
    """A table as it is sent to the tasks; few phrases take little room."""
    return zlib.compress(table.tobytes(), 1)


def _unpacked(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), dtype=np.uint8)


def _counted(now: bytes, before: bytes, longest: int, step: int):
    """Counts the phrases whose parts are marked ``now`` but weren't ``before``, and single words in the first scan of all shards."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, counted = _unpacked(now), _unpacked(before)
        for language, buffer, place in _chunks(batches):
            active = None
            for keys, whole in phrase_keys(words(buffer)[0], language, longest):
                used = keys[whole & active] if active is not None else keys if step < SHARDS else keys[:0]
                key, n = np.unique(used, return_counts=True)
                first = np.full(len(key), (step << PLACE_BITS) + place, dtype=np.int32)
                yield pa.record_batch({"key": pa.array(key.view(np.int64)), "first": pa.array(first), "n": pa.array(n.astype(np.int64))})
                active = _parts_marked(marked, keys, whole) & ~_parts_marked(counted, keys, whole)

    return counts


def _marked(table: np.ndarray, reached: DataFrame) -> np.ndarray:
    """The table with the bits of the keys in ``reached`` set too.  At most one row for 64 bits gets here."""
    bit = F.col("key").bitwiseAND(len(table) * 8 - 1)
    rows = reached.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    table = table.copy()
    table.view(np.uint64)[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return table


def frequent_keys(corpus: DataFrame, least: int, longest: int) -> tuple[np.ndarray, DataFrame]:
    """The table of all phrases that occur ``least`` times or more in their language, and their ``key, place, n``."""
    tables = [np.zeros(2**TABLE_BITS // 8, dtype=np.uint8)]
    pending = None
    for step in range(longest * SHARDS + 1):
        before = tables[max(0, step - SHARDS)]
        if step >= SHARDS and np.array_equal(before, tables[-1]):
            break
        shard = corpus.where(F.col("shard") == step % SHARDS).select("lang", "text", "place")
        seen = shard.mapInArrow(_counted(_packed(tables[-1]), _packed(before), longest, step), "key long, first int, n long")
        total = (seen if pending is None else seen.union(pending)).groupBy("key").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        frequent, since = F.col("n") >= least, F.shiftright("first", PLACE_BITS)
        # What has seen all shards without getting there never will.
        pending = checkpointed(total.where(frequent | (since > step + 1 - SHARDS)))
        # What had seen all shards before this step is marked already.
        tables.append(_marked(tables[-1], pending.where(frequent & (since > step - SHARDS))))
    place = F.col("first") % (SHARDS << PLACE_BITS)
    return tables[-1], pending.where(F.col("n") >= least).select("key", place.cast("long").alias("place"), "n")


def _named(marked: bytes, places: bytes, longest: int):
    """The texts of the phrases that are marked and are to be read from this place."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, spots = _unpacked(marked), _unpacked(places)
        for language, buffer, place in _chunks(batches):
            marks, start, end = words(buffer)
            data = buffer.tobytes()
            for size, (keys, whole) in enumerate(phrase_keys(marks, language, longest), 1):
                at = np.flatnonzero(_is_marked(table, keys) & whole)
                spot = keys[at] ^ np.uint64(place * SPREAD)
                at = at[_is_marked(spots, spot) & _is_marked(spots, spot >> np.uint64(32))]
                key, first = np.unique(keys[at], return_index=True)
                at = at[first]
                phrases = [b" ".join(data[a:b].split()) for a, b in zip(start[at].tolist(), end[at + size - 1].tolist())]
                yield pa.record_batch(
                    {
                        "key": pa.array(key.view(np.int64)),
                        "lang": pa.array([language] * len(at), type=pa.string()),
                        "phrase": pa.array([p.decode("utf-8", "replace") for p in phrases], type=pa.string()),
                        "size": pa.array(np.full(len(at), size, dtype=np.int32)),
                    }
                )

    return texts


def frequent_phrases(documents: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of all phrases of up to ``longest`` words that occur ``least`` times, and ``lang, n``, its words."""
    spark = documents.sparkSession
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    path = f"{run_dir(spark, 'phrases')}/texts"
    columns = "lang string, text binary, n long, place int, shard int"
    rows.mapInArrow(_encoded, columns).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    corpus = spark.read.schema(columns).parquet(path)
    table, frequent = frequent_keys(corpus, least, longest)
    spot = F.col("key").bitwiseXOR(F.col("place") * F.lit(SPREAD))
    spots = _marked(np.zeros_like(table), frequent.select(F.explode(F.array(spot, F.shiftright(spot, 32))).alias("key")))
    place = (F.col("shard") * 2**PLACE_BITS + F.col("place")).alias("place")
    named = corpus.select("lang", "text", place).mapInArrow(
        _named(_packed(table), _packed(spots), longest), "key long, lang string, phrase string, size int"
    )
    # Phrases that only share their bits with others find no partner here.
    found = named.dropDuplicates(["key"]).join(frequent, "key").select("lang", "phrase", "size", F.col("n").alias("f"))
    totals = corpus.groupBy("lang").agg(F.sum("n").alias("n"))
    return checkpointed(found), totals


def _first_words(phrase: str, k: str) -> Column:
    return F.expr(f"substring_index({phrase}, ' ', {k})")


def _score(a: str, whole: str) -> Column:
    """Twice a phrase's count against the counts of its parts, in millionths; decimals, as products may pass 64 bits."""
    return F.expr(f"cast(2000000 * cast({a} as decimal(20, 0)) div ({whole}) as bigint)")


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language that hold together best.

    A phrase is 2 to ``longest`` words in a row without a break (``.,;:!?`` or a
    line end) that occur ``least`` times or more.  ``a`` counts it, ``l`` and ``r`` its two
    parts where it is cut, and ``n`` all words of the language.  Of all cuts, the one with the
    lowest score counts.  Phrases that mostly occur within one longer phrase,
    ``covered_percent`` of the time or more, are left out.  A-Z are lower-cased.
    Null texts have no words, a null language is ``und``, and repeated rows count
    each time.  Ties go to the more frequent, then the first phrase.  Other columns are ignored.
    """
    known, totals = frequent_phrases(documents, least, longest)
    phrases = known.where("size > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumn("first", _first_words("phrase", "k"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = (
        cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .withColumn("score", _score("f", "cast(l as decimal(20, 0)) + cast(r as decimal(20, 0))"))
    )
    scored = parts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    within = (
        phrases.where("size > 2")
        .select("lang", "f", "size", F.split("phrase", " ").alias("words"))
        .select("*", F.explode(F.expr("sequence(2, size - 1)")).alias("part"))
        .select("lang", "f", F.explode(F.expr("transform(sequence(1, size - part + 1), i -> array_join(slice(words, i, part), ' '))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    )
    decimal = "cast({} as decimal(20, 0))"
    covered = F.expr(f"coalesce(100 * {decimal.format('longer')} >= {covered_percent} * {decimal.format('a')}, false)")
    kept = scored.join(within, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
