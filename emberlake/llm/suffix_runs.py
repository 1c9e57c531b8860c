"""Sorted runs of suffixes: front coding, and merging without re-comparing known prefixes.

A suffix is given by the symbols of its first bytes, as one row of integers.
A sorted run stores of each suffix only what differs from the one before it.
A tournament of losers merges runs.  Every waiting suffix remembers how many
symbols it shares with the last winner; of two suffixes, the one that shares
more comes first, and only when both share the same number are further symbols
looked at, from there on.
"""

from __future__ import annotations

import numpy as np

#: Integers of each symbol: 64 bits for the first and the last, 32 bits between.
SYMBOLS = (np.uint64, np.uint32, np.uint32, np.uint32, np.uint32, np.uint64)
WIDTH = len(SYMBOLS)


def shared_symbols(columns: list[np.ndarray]) -> np.ndarray:
    """How many leading symbols each row shares with the row before it; 0 for the first."""
    same = np.ones(max(0, len(columns[0]) - 1), dtype=bool)
    shared = np.zeros(len(columns[0]), dtype=np.uint8)
    for column in columns:
        same &= column[1:] == column[:-1]
        shared[1:] += same
    return shared


def front_coded(columns: list[np.ndarray]) -> bytes:
    """A sorted run: for each row the number of symbols shared with the last row, and the others."""
    shared = shared_symbols(columns)
    parts = [np.uint32(len(shared)).tobytes(), shared.tobytes()]
    parts += [column[shared <= k].astype(SYMBOLS[k]).tobytes() for k, column in enumerate(columns)]
    return b"".join(parts)


def decoded(run: bytes) -> tuple[list[np.ndarray], np.ndarray, int]:
    """The columns of a front-coded run, its shared counts, and the number of bytes read."""
    n = int(np.frombuffer(run, np.uint32, 1)[0])
    shared = np.frombuffer(run, np.uint8, n, 4)
    at, columns = 4 + n, []
    for k, kind in enumerate(SYMBOLS):
        own = shared <= k
        values = np.frombuffer(run, kind, int(own.sum()), at)
        at += values.nbytes
        columns.append(values[np.cumsum(own) - 1] if n else values)
    return columns, shared, at


def merged(runs: list[tuple[list[np.ndarray], np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The order of all rows of some sorted runs, and the symbols shared with the row before.

    Rows are numbered through the runs, in the order of the runs.
    """
    runs = [(columns, shared) for columns, shared in runs]
    n_runs = 1 << max(0, len(runs) - 1).bit_length()
    rows = [list(zip(*(c.tolist() for c in columns))) for columns, _ in runs] + [[]] * (n_runs - len(runs))
    counts = [shared.tolist() for _, shared in runs] + [[]] * (n_runs - len(runs))
    offsets = np.cumsum([0, *map(len, rows)]).tolist()
    heads = [r[0] if r else None for r in rows]
    next_row = [1] * n_runs
    known = [0] * n_runs  # symbols that each head shares with the last winner

    def winner_of(a: int, b: int) -> tuple[int, int]:
        """The run whose head comes first, and the other, which remembers what it shares with it."""
        if heads[b] is None:
            return a, b
        if heads[a] is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        k, one, other = known[a], heads[a], heads[b]
        while k < WIDTH and one[k] == other[k]:
            k += 1
        if k == WIDTH or one[k] < other[k]:
            known[b] = k
            return a, b
        known[a] = k
        return b, a

    losers = [0] * n_runs
    champions = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        champions[node], losers[node] = winner_of(champions[2 * node], champions[2 * node + 1])
    best = champions[1] if n_runs > 1 else 0

    order, shared = [], []
    while heads[best] is not None:
        order.append(offsets[best] + next_row[best] - 1)
        shared.append(known[best])
        at = next_row[best]
        if at < len(rows[best]):
            heads[best], known[best] = rows[best][at], counts[best][at]
            next_row[best] = at + 1
        else:
            heads[best] = None
        node = (best + n_runs) >> 1
        while node:
            best, losers[node] = winner_of(best, losers[node])
            node >>= 1
    return np.array(order, dtype=np.int64), np.array(shared, dtype=np.int64)
