"""Removes long byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus would bring equal strings together, but also
move each byte hundreds of times.  So suffixes are sorted at anchors only: of
each window of the wanted length, the position where a short string has the
least hash.  Equal windows have equal anchors, so anchors whose short string
occurs once drop out.  The others' surroundings are sorted where the documents
are, sent as front-coded runs, and merged where they meet.  Surroundings that
are equal as a whole settle all their windows at once; windows of those that
agree in part only are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import quoted, read_table, written
from .suffix_merge import front_code, front_decode, merge_runs

LENGTH = 200
# Bytes of the string that chooses an anchor.
SEED = 50
# Text bytes handled at once, and strings in a run at most.
CHUNK, RUN = 2_000_000, 100_000
# Surroundings that one owner merges, on average.
OWNED = 40_000

_FACTOR = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes."""
    n = len(data)
    if not _POWERS or len(_POWERS[0]) <= n:
        size = 1 << max(16, n.bit_length())
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size, f, dtype=np.uint64)], dtype=np.uint64)
                      for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][:n], dtype=np.uint64)]
    h = (sums[length:] - sums[:-length]) * _POWERS[1][:n - length + 1]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes, its anchor's distance from the start, and the anchor's hash."""
    seed = min(SEED, max(1, length // 2))
    least = rolling(data, seed)
    ahead, width, wanted = np.zeros(len(least), dtype=np.uint16), 1, length - seed + 1
    while width < wanted:  # minima of windows twice as wide, leftmost first
        step = min(width, wanted - width)
        later = least[step:] < least[:-step]
        ahead = np.where(later, ahead[step:] + np.uint16(step), ahead[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return ahead, least


def _stretches(texts: list[bytes], length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Chunks of whole texts: index range, then for each stretch of windows with one anchor:
    its text, first window, last window (from the text's start), anchor's distance and hash."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK):
            size += len(texts[end])
            end += 1
        joined = b"".join(texts[at:end])
        if len(joined) >= length:
            ahead, key = anchors(np.frombuffer(joined, np.uint8), length)
            ends = np.cumsum([len(t) for t in texts[at:end]])
            owner = np.searchsorted(ends, np.arange(len(key)), side="right")
            whole = np.arange(len(key)) + length <= ends[np.minimum(owner, len(ends) - 1)]
            spot = np.arange(len(key)) + ahead
            new = np.r_[True, (spot[1:] != spot[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(key)] - 1
            good = whole[first]
            first, last = first[good], last[good]
            yield at, end, owner[first], first, last, spot[first], key[first], joined
        at = end


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """Every anchor of every document: its hash, and which of the document's stretches it is."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keys = part["key"].to_numpy()
            for at, _, owner, _, _, _, anchor, _ in _stretches([bytes(t) for t in part["data"]], length):
                number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "key": keys[at + owner], "number": number})

    return docs.mapInPandas(run, "anchor long, key long, number int")


def _send(length: int, owners: int):
    """Per document with repeated anchors: sorted, front-coded surroundings for each owner."""

    def flush(found: dict[int, dict[bytes, list[tuple[int, int]]]]) -> pd.DataFrame:
        rows = []
        for owner, strings in found.items():
            order = sorted(strings)
            places = [strings[s] for s in order]
            rows.append((owner, front_code(order), np.array([len(p) for p in places], dtype="<u4").tobytes(),
                         np.array([x for p in places for x in p], dtype="<i8").tobytes()))
        return pd.DataFrame(rows, columns=["owner", "run", "counts", "places"])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, dict[bytes, list[tuple[int, int]]]] = {}
        held = 0
        for part in parts:
            keys, wanted = part["key"].to_numpy(), part["numbers"].tolist()
            for at, _, owner, first, last, spot, anchor, joined in _stretches([bytes(t) for t in part["data"]], length):
                begins = np.searchsorted(owner, np.arange(owner[-1] + 2)) if len(owner) else np.zeros(1, int)
                starts = np.r_[0, np.cumsum([len(t) for t in part["data"].iloc[at:at + (owner[-1] + 1 if len(owner) else 0)]])]
                for d in range(len(begins) - 1):
                    for i in (begins[d] + np.asarray(wanted[at + d], dtype=np.int64)).tolist():
                        a, b, s = int(first[i]), int(last[i]) + length, int(spot[i])
                        name = int(anchor[i])
                        text = name.to_bytes(8, "big") + joined[s:b] + joined[a:s] + (s - a).to_bytes(2, "big")
                        found.setdefault(name % owners, {}).setdefault(text, []).append((int(keys[at + d]), a - int(starts[d])))
                        held += 1
                if held >= RUN:
                    yield flush(found)
                    found, held = {}, 0
        if found:
            yield flush(found)

    return run


def _settle(length: int):
    """At an owner: which windows of the merged surroundings occur more than once."""

    def run(runs: pd.DataFrame) -> pd.DataFrame:
        counts = [np.frombuffer(c, "<u4") for c in runs["counts"]]
        ends = [np.cumsum(c) for c in counts]
        places = [np.frombuffer(p, "<i8").reshape(-1, 2) for p in runs["places"]]
        spans: list[np.ndarray] = []
        mixed: list[tuple[bytes, list[np.ndarray]]] = []

        def close(group: list[tuple[bytes, list[np.ndarray]]]) -> None:
            if len(group) > 1:
                mixed.extend(group)
            elif group and sum(map(len, group[0][1])) > 1:
                spans.extend(np.column_stack([p, p[:, 1] + len(group[0][0]) - 10 - length]) for p in group[0][1])

        group: list[tuple[bytes, list[np.ndarray]]] = []
        for text, shared, r, i in merge_runs([front_decode(x) for x in runs["run"]]):
            here = places[r][ends[r][i] - counts[r][i]:ends[r][i]]
            if group and shared == len(text) == len(group[-1][0]):
                group[-1][1].append(here)
            else:
                if group and shared < 8:
                    close(group)
                    group = []
                group.append((text, [here]))
        close(group)
        if mixed:
            spans += _compare(mixed, length)
        found = np.concatenate(spans) if spans else np.empty((0, 3), dtype=np.int64)
        return pd.DataFrame(found, columns=["key", "first", "last"])

    return run


def _compare(mixed: list[tuple[bytes, list[np.ndarray]]], length: int) -> list[np.ndarray]:
    """Windows that occur again, among surroundings which agree in part."""
    texts = []
    for text, _ in mixed:
        before = int.from_bytes(text[-2:], "big")
        texts.append(text[len(text) - 2 - before:-2] + text[8:len(text) - 2 - before])
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    hashes = rolling(np.frombuffer(b"".join(texts), np.uint8), length)
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    mine = hashes[starts[owner] + within]
    often = np.array([sum(map(len, p)) > 1 for _, p in mixed])
    order = np.argsort(mine, kind="stable")
    same = mine[order][1:] == mine[order][:-1]
    again = np.zeros(len(mine), dtype=bool)
    again[order] = np.r_[same, False] | np.r_[False, same]
    again |= often[owner]
    edge = np.flatnonzero(np.diff(np.r_[0, again.astype(np.int8), 0]) | np.r_[0, np.diff(owner) != 0, 0] * 2)
    out = []
    for a, b in zip(edge[:-1], edge[1:]):
        if again[a]:
            out += [np.column_stack([p[:, 0], p[:, 1] + within[a], p[:, 1] + within[b - 1]]) for p in mixed[owner[a]][1]]
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's bytes without the strings of ``length`` bytes that also start elsewhere.

    Texts are UTF-8 bytes; a null text is empty.  Strings never cross from
    one row into another, but may repeat within a row and may overlap.  All
    occurrences go, the first one too, as judged on the texts before anything
    is removed.  Rows that repeat an id and its text count as further copies.

    Columns: doc_id, n_bytes, spans (start and end of what was removed, in
    bytes) and kept (the remaining bytes, which may end within a character).
    """
    data = F.coalesce(quoted(text_col), F.lit("")).cast("binary")
    rows = docs.select(quoted(id_col).alias("doc_id"), data.alias("data"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "data"))
    long = rows.where(F.octet_length("data") >= length).select("key", "data")

    found = written(_anchored(long, length), "repeat-anchors")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = written(found.join(again, "anchor", "left_semi").groupBy("key").agg(
        F.collect_set("number").alias("numbers"), F.count("*").alias("n")), "repeat-wanted")
    owners = max(16, -(-(wanted.agg(F.sum("n")).first()[0] or 0) // OWNED))
    runs = (long.join(wanted.select("key", "numbers"), "key")
            .mapInPandas(_send(length, owners), "owner long, run binary, counts binary, places binary"))
    repeats = written(runs.groupBy("owner").applyInPandas(_settle(length), "key long, first long, last long"), "repeat-spans")

    @F.pandas_udf("spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, last in zip(texts, firsts, lasts):
            text, spans, kept, at = bytes(text), [], [], 0
            for a, b in sorted(zip(first, last)) if first is not None else []:
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], int(b) + length)
                else:
                    spans.append([int(a), int(b) + length])
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            out.append(([{"start": a, "end": b} for a, b in spans], b"".join([*kept, text[at:]])))
        return pd.DataFrame(out, columns=["spans", "kept"])

    spans = repeats.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("s"))
    joined = rows.join(spans.select("key", F.col("s.first").alias("first"), F.col("s.last").alias("last")), "key", "left")
    done = joined.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "first", "last").alias("c"))
    return done.select("doc_id", "n_bytes", "c.spans", "c.kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur again, as counts and a digest."""
    done = remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
