"""URL filtering with a bit-parallel wildcard automaton.

All rules run at once over each URL.  Every glob is a row of positions; the
positions of all globs are packed into 64-bit words, and one step per character
moves every partial match of every rule: shift, mask by the character, keep the
stars that may go on.  URLs of a batch advance together, so a step is a few
array operations for thousands of URLs and all rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.tables import read_table

#: ``host/path`` rules: they hold for the host, its subdomains, and paths that start so.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Globs over ``host/path`` that judge what no site rule covers.
BLOCKED_GLOBS = ("*casino*", "*poker*", "*porn*", "*xxx*", "*betting*", "*viagra*", "*free-money*")

#: A star that stays within the host name; no URL holds this character.
HOST_STAR = "\x01"


@dataclass(frozen=True)
class Automaton:
    """Masks of ``n`` words each: per byte, the positions that it may fill or that may wait."""

    fill: np.ndarray  # [256, words]: a step onto the position is possible
    wait: np.ndarray  # [256, words]: the position may repeat (stars)
    first: np.ndarray  # [words]: first positions of the globs
    last_word: np.ndarray  # [globs]
    last_bit: np.ndarray  # [globs]

    @classmethod
    def of(cls, globs: list[str]) -> Automaton:
        """A glob must fit the whole string; it may start and end with a star.

        A position is a literal character with a flag whether a star follows
        it: while waiting there, any (or any host) character may pass.  Each
        glob starts with a position for the mark before the string.
        """
        positions: list[tuple[int, str]] = []
        starts, ends = [], []
        for glob in globs:
            starts.append(len(positions))
            at: list[tuple[int, str]] = [(0, "")]
            for byte in glob.encode():
                if chr(byte) in ("*", HOST_STAR):
                    at[-1] = (at[-1][0], "any" if byte == 42 or at[-1][1] == "any" else "host")
                else:
                    at.append((byte, ""))
            positions += at
            ends.append(len(positions) - 1)
        words = max(1, -(-len(positions) // 64))
        fill, wait = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        first = np.zeros(words, np.uint64)
        for i, (byte, star) in enumerate(positions):
            word, bit = i // 64, np.uint64(1 << (i % 64))
            if i not in starts:
                fill[byte, word] |= bit
            if star:
                wait[:, word] |= bit
            if star == "host":
                wait[ord("/"), word] &= ~bit
        for i in starts:
            first[i // 64] |= np.uint64(1 << (i % 64))
        tail = np.array(ends, dtype=np.int64)
        return cls(fill, wait, first, tail // 64, (tail % 64).astype(np.uint64))

    def matches(self, strings: list[bytes]) -> np.ndarray:
        """Which globs fit which strings: booleans of [strings, globs]."""
        size = np.array([len(s) for s in strings], dtype=np.int64)
        order = np.argsort(-size, kind="stable")
        buffer = np.frombuffer(b"".join(strings) + b"\0", dtype=np.uint8)
        at = (np.cumsum(size) - size)[order]
        state = np.tile(self.first, (len(strings), 1))
        live = len(strings)
        for step in range(int(size.max(initial=0))):
            while live and size[order[live - 1]] <= step:
                live -= 1  # the shorter strings are done and keep their state
            now = state[:live]
            byte = buffer[at[:live] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.fill[byte]) | (now & self.wait[byte])
        found = np.empty((len(strings), len(self.last_bit)), dtype=bool)
        found[order] = (state[:, self.last_word] >> self.last_bit) & np.uint64(1) == 1
        return found


def _verdicts(site_rules: dict[str, str], blocked: tuple[str, ...]):
    ranked = sorted(site_rules, key=lambda r: (-len(r), r))
    # A leading dot makes the host itself look like one of its subdomains.
    globs = [f"{HOST_STAR}.{rule}*" for rule in ranked] + list(blocked)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton.of(globs)
        rules = np.array([*ranked, None], dtype=object)
        for batch in batches:
            texts = [f".{h}{p}".encode() for h, p in zip(batch["host"], batch["path"])]
            fits = automaton.matches(texts)
            site = np.where(fits[:, : len(ranked)].any(1), fits[:, : len(ranked)].argmax(1), len(ranked))
            bad = fits[:, len(ranked) :].any(1) | (batch["host"] == "").to_numpy()
            ruled = np.array([*[site_rules[r] for r in ranked], None], dtype=object)[site]
            verdict = np.where(site < len(ranked), ruled, np.where(bad, "block", "allow"))
            yield batch.assign(rule=rules[site], verdict=verdict)

    return judge


def url_verdicts(
    pages: DataFrame, site_rules: dict[str, str] | None = None, blocked: tuple[str, ...] = BLOCKED_GLOBS
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per page.

    The longest fitting site rule decides; without one, a page is blocked if a
    blocking glob fits or if it has no host (null URLs and those without
    ``://``), and allowed otherwise.  Only A-Z of the host are lower-cased.
    Repeated pages are judged alike; other columns are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = r"(?s)^.*?://([^/?#]*)"
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, host, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(url, host + r"([^?#]*)", 2).alias("path"),
    )
    kind = parts.schema["page_id"].dataType.simpleString()
    judge = _verdicts(SITE_RULES if site_rules is None else site_rules, blocked)
    return parts.mapInPandas(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided it."""
    return url_verdicts(read_table(spark, data_dir, "pages"))
