"""Removal of long byte strings that occur more than once, by a distributed suffix sort.

A full suffix array has an entry for every byte.  Here a suffix is sampled where
the text itself says so: in every window of ``length`` bytes, the 8 bytes with
the smallest hash in its middle half mark one suffix, so equal windows always
mark the same one.  About one suffix per 100 bytes is left.  Its symbols are
fingerprints of the blocks of text that follow, and last of the text before it.

Tasks sort the suffixes of their documents into runs and exchange them front
coded, cut by ranges of the first symbol.  Merging the runs of a range brings
equal suffixes together.  Suffixes that are equal in all symbols prove their
windows repeated.  Where neighbours share only some, at the edges of repeated
passages, the windows in question are compared one by one.

Copies within a task are settled there, and one of them speaks for all in the
exchange, so a passage that every document holds makes no task larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import checkpointed, whole_text
from emberlake.llm.hashing import BASE, OTHER_BASE, RangeHash, mixed
from emberlake.llm.suffix_runs import WIDTH, decoded, front_coded, merged, shared_symbols
from emberlake.tables import read_table

#: Bytes of a string that may occur only once.
LENGTH = 400
#: Bytes of text sampled at once, and suffixes of one run.
BUFFER = 1_000_000
RUN = 400_000
#: Ranges of the first symbol for each shuffle partition.
RANGES_PER_PARTITION = 8
#: Blocks of text after the first symbol's.
BLOCKS = WIDTH - 2


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int, int]]]]:
    """Buffers of text, and for each part its document, place in it, and the windows that start in it.

    Parts of long texts overlap by what the windows at their borders look at.
    """
    parts, bounds, held = [], [], 0
    for i, text in enumerate(texts):
        for first in range(0, len(text) - length + 1, BUFFER):
            last = min(first + BUFFER, len(text) - length + 1)
            begin = max(0, first - length)
            part = text[begin : last + 2 * length]
            if held and held + len(part) > BUFFER:
                yield np.frombuffer(b"".join(parts), dtype=np.uint8), bounds
                parts, bounds, held = [], [], 0
            bounds.append((i, held - begin, held + first - begin, held + last - begin))
            parts.append(part)
            held += len(part)
    if parts:
        yield np.frombuffer(b"".join(parts), dtype=np.uint8), bounds


def _marked(buffer: np.ndarray, length: int) -> np.ndarray:
    """For every window, by its first byte, the place that its middle half marks."""
    eight = buffer.astype(np.uint64)
    for k in (1, 2, 4):
        eight = eight[:-k] | eight[k:] << np.uint64(8 * k)
    smallest = mixed(eight) & ~np.uint64(2**24 - 1) | np.arange(len(eight), dtype=np.uint64)
    span, reach = length // 2, 1
    while reach * 2 <= span:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    if reach < span:
        smallest = np.minimum(smallest[: -(span - reach)], smallest[span - reach :])
    return (smallest[length // 4 :] & np.uint64(2**24 - 1)).astype(np.int64)


def sampled_suffixes(texts: list[bytes], length: int = LENGTH) -> tuple[list[np.ndarray], np.ndarray]:
    """Symbols of the sampled suffixes, and rows of text number, first window, last window, suffix.

    A window is named by its first byte; those from the first to the last mark
    the suffix.  The suffix starts ``length // 4`` before the mark, so that all
    its windows hold its first ``length // 2`` bytes.
    """
    half, block = length // 2, -(-(length - length // 2) // BLOCKS)
    columns: list[list[np.ndarray]] = [[] for _ in range(WIDTH)]
    places = [np.zeros((0, 4), dtype=np.int64)]
    for buffer, bounds in _pieces(texts, length):
        marked, hashes = _marked(buffer, length), RangeHash(buffer)
        for column in columns:
            column.append(np.zeros(0, dtype=np.uint64))
        valid = np.concatenate([np.arange(first, last) for _, _, first, last in bounds])
        part = np.repeat(np.arange(len(bounds)), [last - first for _, _, first, last in bounds])
        mark = marked[valid]
        new = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (part[1:] != part[:-1])]))
        first, last = valid[new], valid[np.append(new[1:], len(valid)) - 1]
        text, offset, *_ = np.array(bounds).T
        owner, start = part[new], mark[new] - length // 4
        ends = np.minimum(offset + np.array([len(texts[i]) for i in text]), len(buffer))[owner]
        begins = np.maximum(offset, 0)[owner]
        columns[0].append(hashes.of(start, start + half))
        for k in range(BLOCKS):
            a = np.minimum(start + half + k * block, ends)
            b = np.minimum(np.minimum(a + block, start + length), ends)
            columns[k + 1].append(hashes.of(a, np.maximum(a, b)) >> np.uint64(32))
        columns[-1].append(hashes.of(np.maximum(start - half + 1, begins), start))
        places.append(np.stack([text[owner], first - offset[owner], last - offset[owner], start - offset[owner]], axis=1))
    place = np.concatenate(places)
    joined = [np.concatenate(c) if c else np.zeros(0, dtype=np.uint64) for c in columns]
    # A suffix at the border of two parts of a long text was found in both.
    again = np.zeros(len(place), dtype=bool)
    again[1:] = (place[1:, 0] == place[:-1, 0]) & (place[1:, 3] == place[:-1, 3])
    kept = np.flatnonzero(~again)
    place[kept, 2] = place[np.append(kept[1:], len(place)) - 1, 2] if len(kept) else place[kept, 2]
    return [c[kept] for c in joined], place[kept]


def _spans(key: np.ndarray, first: np.ndarray, last: np.ndarray, weight: int = 0) -> dict[str, pa.Array]:
    return {"key": pa.array(key), "first": pa.array(first), "last": pa.array(last), "weight": pa.array(np.full(len(key), weight))}


RUN_ROW = "part int, run binary, key long, first long, last long, weight long"
SPAN_ROW = "key long, first long, last long, weight long"


def _run(columns: list[np.ndarray], place: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """One sorted run cut by ranges, and the windows that it settles by itself.

    ``place`` has the document's key, first window, last window and suffix.
    """
    order = np.lexsort(columns[::-1])
    columns, place = [c[order] for c in columns], place[order]
    new = shared_symbols(columns) < WIDTH
    copies = np.diff(np.flatnonzero(np.append(new, True)))
    settled = place[np.repeat(copies, copies) > 1]
    yield pa.record_batch(
        {"part": pa.array(np.abs(settled[:, 0]) % ranges, pa.int32()), "run": pa.nulls(len(settled), pa.binary())}
        | _spans(settled[:, 0], settled[:, 1], settled[:, 2])
    )
    columns, place = [c[new] for c in columns], place[new]
    part = (columns[0] // (np.uint64(2**64 - 1) // np.uint64(ranges) + np.uint64(1))).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    blocks = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        near = np.stack([place[a:b, 3] - place[a:b, 1], place[a:b, 2] - place[a:b, 1], np.minimum(copies[a:b], 2)], axis=1)
        blocks.append(
            front_coded([c[a:b] for c in columns]) + place[a:b, 0].tobytes() + place[a:b, 1].astype(np.int32).tobytes() + near.astype(np.uint16).tobytes()
        )
    none = pa.nulls(len(blocks), pa.int64())
    yield pa.record_batch(
        {"part": pa.array(part[cuts[:-1]], pa.int32()), "run": pa.array(blocks, pa.binary()), "key": none, "first": none, "last": none, "weight": none}
    )


def _range_rows(runs: list[bytes], length: int) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range: settled windows (weight 0), and windows to compare.

    To compare are the windows of a suffix that shares its first symbol with a
    different one.  They reach at most to the end of the first block that
    differs.  Weight 2 means that the suffix itself is repeated and only serves
    as a partner.
    """
    parts, places = [], []
    for run in runs:
        columns, shared, at = decoded(run)
        n = len(shared)
        parts.append((columns, shared))
        key = np.frombuffer(run, np.int64, n, at)
        first = np.frombuffer(run, np.int32, n, at + 8 * n).astype(np.int64)
        near = np.frombuffer(run, np.uint16, 3 * n, at + 12 * n).reshape(n, 3).astype(np.int64)
        places.append(np.column_stack([key, first, first + near[:, 1], first + near[:, 0], near[:, 2]]))
    order, shared = merged(parts)
    place = np.concatenate(places)[order]
    new = np.flatnonzero(shared < WIDTH)
    group = np.cumsum(shared < WIDTH) - 1
    copies = np.bincount(group, place[:, 4])
    # Copies within a task were settled there already.
    settled = place[(copies[group] > 1) & (place[:, 4] == 1)]
    yield pa.record_batch(_spans(settled[:, 0], settled[:, 1], settled[:, 2]))
    before = shared[new]
    most = np.maximum(before, np.append(before[1:], 0))
    half, block = length // 2, -(-(length - length // 2) // BLOCKS)
    reach = np.minimum(half + most * block - 1, length)
    reach[most > BLOCKS] = length
    one = place[new]
    last = np.minimum(one[:, 2], one[:, 3] + reach - length)
    for weight in (1, 2):
        use = (most > 0) & (last >= one[:, 1]) & (np.minimum(copies, 2) == weight)
        yield pa.record_batch(_spans(one[use, 0], one[use, 1], last[use], weight))


def suffix_matches(rows: DataFrame, length: int) -> DataFrame:
    """``key, first, last, weight``: ranges of windows of the texts in ``key, text``."""
    ranges = RANGES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list[np.ndarray], np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                yield from _run([np.concatenate(c) for c in zip(*(h[0] for h in held))], np.concatenate([h[1] for h in held]), ranges)
                held.clear()

        for batch in batches:
            key = batch.column("key").to_numpy()
            texts = [t.as_buffer().to_pybytes() for t in batch.column("text").cast(pa.binary())]
            step = max(1, len(texts) * BUFFER // max(1, sum(map(len, texts))))
            for start in range(0, len(texts), step):
                columns, place = sampled_suffixes(texts[start : start + step], length)
                place[:, 0] = key[start + place[:, 0]]
                held.append((columns, place))
                if sum(len(p) for _, p in held) >= RUN:
                    yield from flush()
        yield from flush()

    def merged_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, []
        for batch in batches:
            known = batch.filter(batch.column("run").is_null())
            yield known.select(["key", "first", "last", "weight"])
            rest = batch.filter(batch.column("run").is_valid())
            for part, run in zip(rest.column("part").to_pylist(), rest.column("run")):
                if part != current and runs:
                    yield from _range_rows(runs, length)
                    runs = []
                current = part
                runs.append(run.as_py())
        if runs:
            yield from _range_rows(runs, length)

    runs = rows.mapInArrow(sorted_runs, RUN_ROW)
    return runs.repartition("part").sortWithinPartitions("part").mapInArrow(merged_ranges, SPAN_ROW)


#: A window and its weight are one number, ``4 * first + weight``, to keep the exchange small.
WINDOW_ROW = "mark long, other_mark int, key long, window long"


def _met_windows(mark: np.ndarray, other: np.ndarray, key: np.ndarray, window: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows of one task: repeated ones are settled, and one of each kind goes on to the others."""
    order = np.lexsort((window & 3, other, mark))[::-1]  # repeated partners come first
    mark, other, key, window = (x[order] for x in (mark, other, key, window))
    new = np.concatenate([[True], (mark[1:] != mark[:-1]) | (other[1:] != other[:-1])])
    group = np.cumsum(new) - 1
    total = np.minimum(np.bincount(group, window & 3), 2).astype(np.int64)
    settled = (total[group] > 1) & (window & 3 == 1)
    n = int(settled.sum())
    columns = WINDOW_ROW.replace(" long", "").replace(" int", "").split(", ")
    yield pa.record_batch([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.array(key[settled]), pa.array(window[settled] & ~3)], columns)
    go_on = (mark[new], other[new].astype(np.int32), key[new], window[new] & ~3 | total)
    yield pa.record_batch([pa.array(x) for x in go_on], columns)


def repeated_windows(rows: DataFrame, questions: DataFrame, length: int) -> DataFrame:
    """``key, first`` of the questioned windows that occur elsewhere, compared one by one."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for text, key, ranges in zip(batch.column("text").cast(pa.binary()), batch.column("key").to_pylist(), batch.column("ranges").to_pylist()):
                data = text.as_buffer().to_pybytes()
                asked = [(r["first"], r["last"], r["weight"]) for r in ranges]
                for low, high, weight in asked:
                    first = np.arange(low, high + 1)
                    buffer = np.frombuffer(data, np.uint8, high + length - low, low)
                    mark, other = (RangeHash(buffer, base).of(first - low, first - low + length).view(np.int64) for base in (BASE, OTHER_BASE))
                    held.append(np.stack([mark, other >> 32, np.full(len(first), key), 4 * first + weight]))
                if sum(h.shape[1] for h in held) >= RUN:
                    yield from _met_windows(*np.concatenate(held, axis=1))
                    held = []
        if held:
            yield from _met_windows(*np.concatenate(held, axis=1))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_window = None  # the last window so far, while it is the only one of its kind
        last = None
        for batch in batches:
            known = batch.filter(batch.column("mark").is_null())
            yield pa.record_batch({"key": known.column("key"), "first": pa.array(known.column("window").to_numpy() >> 2)})
            mark, other, key, window = (batch.filter(batch.column("mark").is_valid()).column(i).to_numpy() for i in range(4))
            first, weight = window >> 2, window & 3
            if not len(mark):
                continue
            new = np.concatenate([[(mark[0], other[0]) != last], (mark[1:] != mark[:-1]) | (other[1:] != other[:-1])])
            group = np.cumsum(new)
            total = np.bincount(group, weight)
            if not new[0]:
                total[0] += 2  # its kind was met before
                if open_window is not None:
                    yield pa.record_batch({"key": pa.array([open_window[0]]), "first": pa.array([open_window[1]])})
            found = (total[group] > 1) & (weight == 1)
            yield pa.record_batch({"key": pa.array(key[found]), "first": pa.array(first[found])})
            last = (mark[-1], other[-1])
            open_window = (int(key[-1]), int(first[-1])) if total[group[-1]] == 1 else None

    asked = questions.groupBy("key").agg(F.collect_list(F.struct("first", "last", "weight")).alias("ranges"))
    # All columns of the rows go along, so that Spark deals out the texts once for this and for the cut.
    marked = rows.join(asked, "key").select(*rows.columns, "ranges").mapInArrow(windows, WINDOW_ROW)
    place = F.coalesce("mark", F.xxhash64("key", "window"))
    return marked.repartition(place).sortWithinPartitions("mark", "other_mark").mapInArrow(met, "key long, first long")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` per document.

    Every byte covered by a string of ``length`` bytes that starts anywhere
    else too, in this document or another, is removed; ``kept`` holds the
    others, as binary, because a cut may split a character.  Strings never
    cross documents and are judged on the input.  Null texts count as empty.
    Repeated rows are occurrences like any other.  Other columns are ignored.
    """
    # All three columns are computed, which keeps the plans of both text exchanges alike.
    rows = documents.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("document"),
        F.xxhash64("doc_id", "text").alias("key"),
        whole_text().alias("text"),
    )
    matches = checkpointed(suffix_matches(rows.select("key", "text").where(F.octet_length("text") >= length), length))
    compared = repeated_windows(rows, matches.where("weight > 0"), length)
    found = matches.where("weight = 0").select("key", "first", "last").union(compared.select("key", "first", F.col("first").alias("last")))
    spans = found.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed, n_spans, sizes = [], [], [], []
            for text, ranges in zip(batch["text"], batch["spans"]):
                data = text.encode("utf-8", "surrogatepass")
                sizes.append(len(data))
                if ranges is None or not len(ranges):
                    kept.append(data)
                    removed.append(0)
                    n_spans.append(0)
                    continue
                edge = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edge, [r["first"] for r in ranges], 1)
                np.add.at(edge, [r["last"] + length for r in ranges], -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64"), "kept": kept, "n_bytes": sizes, "n_removed": removed, "n_spans": n_spans}
            )

    return rows.join(spans, "key", "left").select("document.doc_id", "text", "spans").mapInPandas(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
