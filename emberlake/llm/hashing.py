"""Vectorised 64-bit fingerprints of many byte ranges, words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes handled at once; arrays take about 40 times as much memory.
BUFFER = 1_000_000

#: Odd multipliers; two of them give two independent fingerprints.
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xA0761D6478BD642F
_BYTES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed random-looking permutation of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, dtype=np.uint64)]), dtype=np.uint64)


class RangeHash:
    """Fingerprints of any ranges of one buffer, from sums of its bytes times powers of a base.

    Equal bytes give equal fingerprints wherever they stand.
    """

    def __init__(self, buffer: np.ndarray, base: int = BASE):
        room = max(BUFFER, 1 << (len(buffer) - 1).bit_length()) if len(buffer) else BUFFER
        self._back = _powers(room, pow(base, -1, 2**64))
        weighted = _BYTES[buffer] * _powers(room, base)[: len(buffer)]
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(weighted, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        plain = (self._sums[ends] - self._sums[starts]) * self._back[starts]
        return mixed(plain + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _word_slices(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts, or parts of long texts cut at white space, in buffers of bounded size."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = at + BUFFER
            while end < len(text) and not _SPACE[text[end]]:
                end += 1
            part = text[at:end]
            if held and held + len(part) > BUFFER:
                yield owners, parts
                owners, parts, held = [], [], 0
            owners.append(i)
            parts.append(part)
            held += len(part) + 1
            at = end
    if parts:
        yield owners, parts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word, A-Z lower-cased, and the text it belongs to."""
    hashes, text_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for owners, parts in _word_slices(texts):
        buffer = _FOLD[np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(_SPACE[buffer], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes.append(RangeHash(buffer).of(starts, ends))
        part_ends = np.cumsum([len(p) + 1 for p in parts])
        text_of.append(np.array(owners)[np.searchsorted(part_ends, starts, side="right")])
    return np.concatenate(hashes), np.concatenate(text_of)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as sorted fingerprints, and the bounds of each set.

    A text with fewer words than ``width`` has its whole sequence as its only
    shingle; one without words has none.
    """
    words, text_of = word_hashes(texts)
    n = np.bincount(text_of, minlength=len(texts))
    first = np.cumsum(n) - n
    position = np.arange(len(words)) - first[text_of]
    left = n[text_of] - position  # words from here to the end of the text
    combined = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        inside = np.flatnonzero(left > k)
        combined[inside] = mixed(combined[inside] * np.uint64(3) + words[inside + k] + np.uint64(k))
    is_shingle = (left >= width) | (position == 0)
    shingles, text_of = combined[is_shingle], text_of[is_shingle]
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    return shingles[fresh], np.searchsorted(text_of[fresh], np.arange(len(texts) + 1))
