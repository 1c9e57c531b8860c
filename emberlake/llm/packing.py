"""Packing documents into training sequences of several permitted lengths.

Best fit over variable capacities: pieces are placed from long to short, each
into the open sequence that it fills best.  If none has room, the length that
costs least for each word it is likely to hold is opened.  In the end every
sequence shrinks to the smallest length that holds its contents.

Each task packs its own documents, a bounded chunk at a time, so nothing is
shuffled and memory does not grow with the table; a chunk leaves at most a few
sequences unfilled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.common import WORD, whole_text, word_count
from emberlake.tables import read_table

#: Permitted sequence lengths, in words.
LENGTHS = (256, 512, 1024, 2048, 4096)
#: What a sequence costs besides its length, in words.
OVERHEAD = 32
#: Characters of text that a task packs at a time.
CHUNK_CHARS = 16_000_000

LAYOUT = (
    "sequence_id long, length int, n_used int, slot int, doc_id long, piece int, first_word int, n_words int, text string"
)


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and the final length of each sequence.

    No size may exceed the largest length.
    """
    place = [0] * len(sizes)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # open sequences by room left
    ahead = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        ahead -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left = min((c for c in lengths if c >= size), key=lambda c: ((c + overhead) / min(c, size + ahead), c))
            sequence = len(used)
            used.append(0)
        used[sequence] += size
        place[i] = sequence
        if left > size:
            insort(room, (left - size, sequence))
    return place, [min(c for c in lengths if c >= n) for n in used]


def _pieces(text: str, n_words: int, longest: int) -> Iterator[tuple[int, int, str]]:
    """First word, word count and text of each piece; joined, the texts are the document."""
    if n_words <= longest:
        yield 0, n_words, text
        return
    cuts = [m.start() for i, m in enumerate(re.finditer(WORD, text)) if i % longest == 0]
    cuts[0] = 0
    for k, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(text)])):
        yield k * longest, min(longest, n_words - k * longest), text[start:end]


def packed_sequences(
    documents: DataFrame,
    lengths: tuple[int, ...] = LENGTHS,
    overhead: int = OVERHEAD,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Documents longer than the longest sequence are cut between words; the
    pieces of a document, joined in order, are its text.  Documents without
    words (null and blank texts) fill nothing and have no row.  Repeated rows
    are packed each for itself.
    """
    longest = max(lengths)

    def flushed(rows: list[tuple], first_id: int) -> pd.DataFrame:
        pieces = [(doc, k, *p) for doc, n, text in rows for k, p in enumerate(_pieces(text, n, longest))]
        place, length = pack([p[3] for p in pieces], lengths, overhead)
        table = pd.DataFrame(pieces, columns=["doc_id", "piece", "first_word", "n_words", "text"])
        table["doc_id"] = table["doc_id"].astype("Int64")
        table["sequence"] = place
        table = table.sort_values("sequence", kind="stable")
        together = table.groupby("sequence")
        return table.assign(
            sequence_id=table["sequence"] + first_id,
            length=[length[s] for s in table["sequence"]],
            n_used=together["n_words"].transform("sum"),
            slot=together.cumcount(),
        )[[c.split()[0] for c in LAYOUT.split(", ")]]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, n, text in zip(batch["doc_id"].astype("Int64"), batch["n"], batch["text"]):
                rows.append((doc, n, text))
                held += len(text)
                if held >= chunk_chars:
                    done = flushed(rows, next_id)
                    next_id = int(done["sequence_id"].max()) + 1
                    yield done
                    rows, held = [], 0
        if rows:
            yield flushed(rows, next_id)

    sized = documents.select(F.col("doc_id").cast("long").alias("doc_id"), word_count(whole_text()).cast("int").alias("n"), "text")
    return sized.where("n > 0").mapInPandas(packed, LAYOUT)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into training sequences."""
    return packed_sequences(read_table(spark, data_dir, "documents"))
