"""Sorted runs of byte strings: front coding, and merging without repeated comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Merged = tuple[bytes, int, int, int]


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    differ = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> bytes:
    """A sorted run in which each string names only what it doesn't share with the one before."""
    shared = [0] * len(strings)
    for i in range(1, len(strings)):
        shared[i] = shared_length(strings[i - 1], strings[i])
    sizes = np.array([shared, [len(s) - n for s, n in zip(strings, shared)]], dtype="<u4")
    return np.array([len(strings)], dtype="<u4").tobytes() + sizes.tobytes() + b"".join(s[n:] for s, n in zip(strings, shared))


def front_decode(run: bytes) -> tuple[list[bytes], list[int]]:
    """The strings of a run and how much each shares with the one before."""
    n = int(np.frombuffer(run, "<u4", 1)[0])
    shared, sizes = np.frombuffer(run, "<u4", 2 * n, 4).reshape(2, n).tolist()
    strings, last, at = [], b"", 4 + 8 * n
    for keep, size in zip(shared, sizes):
        last = last[:keep] + run[at:at + size]
        strings.append(last)
        at += size
    return strings, shared


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[Merged]:
    """Merges sorted runs by a loser tree: (string, shared with the one before, run, place in the run).

    Every string waiting in the tree knows how much it shares with the last
    winner.  Of two strings the one that shares more comes first; only when
    both share the same length are they compared, and only from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    place = [0] * width
    # The string each run offers, and how much it shares with the last one given out; None: the run has ended.
    head: list[bytes | None] = [runs[r][0][0] if r < len(runs) and runs[r][0] else None for r in range(width)]
    known = [0] * width
    loser = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser then knows what it shares with the winner."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = shared_length(x, y, known[a])
        if x[n:n + 1] <= y[n:n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    best = list(range(width)) * 2
    for node in range(width - 1, 0, -1):
        best[node], loser[node] = play(best[2 * node], best[2 * node + 1])
    winner = best[1] if width > 1 else 0
    while head[winner] is not None:
        strings, shared = runs[winner]
        at = place[winner]
        yield strings[at], known[winner], winner, at
        place[winner] = at = at + 1
        if at < len(strings):
            head[winner], known[winner] = strings[at], shared[at]
        else:
            head[winner] = None
        node = (winner + width) // 2
        while node:
            winner, loser[node] = play(winner, loser[node])
            node //= 2
