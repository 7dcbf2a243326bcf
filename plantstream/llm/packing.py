"""Packs documents into training sequences by cutting-stock column generation.

A linear program over the histogram of piece lengths chooses patterns, that
is, how many pieces of which length share a sequence.  A knapsack over the
program's prices finds the next useful pattern until none is left.  The
rounded patterns then say where the n-th piece of each length goes, so
placing the pieces needs no search.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import quoted, read_table, written

if TYPE_CHECKING:
    import tiktoken

CAPACITY = 2048
END_OF_DOCUMENT = 1
# Lengths are planned in steps of so many tokens; the pieces keep their true lengths.
GRAIN = 8
# Distance from the optimum, as a share, at which pattern search ends.
GAP = 1e-3
# Exchanges of patterns after which the inverse of the basis is computed anew, against rounding errors.
REFRESH = 50
# Pieces numbered in one task, on average.
RANKED = 200_000

# The split of byte-level BPE vocabularies of this kind.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file of the ``tokenizers`` library.

    Such a file writes bytes that don't print as characters from U+0100 on.
    Its ids are ranks, so they order the merges.  Encode with
    ``allowed_special="all"`` to get the library's own ids for special tokens
    that a text spells out.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printed = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's tokens, closed by the end token, cut into pieces of at most ``capacity``."""

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_level_encoding(tokenizer)
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(END_OF_DOCUMENT))
                data = ids.astype("<u4").tobytes()
                for start in range(0, len(ids), capacity):
                    length = min(capacity, len(ids) - start)
                    rows.append((doc_id, start, length, zlib.crc32(data[4 * start:4 * (start + length)]), len(ids)))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": part["doc_id"].dtype}) if len(rows) else out

    rows = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: an unbounded knapsack.  ``sizes`` rise."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room], choice[room] = value[room - 1], -1
        if fitting[room]:
            worth = value[room - sizes[:fitting[room]]] + prices[:fitting[room]]
            top = int(worth.argmax())
            if worth[top] > value[room]:
                value[room], choice[room] = worth[top], top
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def cutting_plan(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, so that exactly ``counts`` items of ``sizes`` are placed."""
    sizes, counts = np.asarray(sizes, dtype=np.int64), np.asarray(counts, dtype=np.int64)
    n = len(sizes)
    if n == 0:
        return np.zeros((0, 0), dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Slightly uneven demands keep every exchange of patterns an improvement.
    demand = counts * (1 + 1e-9 * np.arange(1, n + 1)) + 1e-7 * np.arange(1, n + 1)
    basis = np.diag(capacity // sizes).astype(np.float64)
    inverse, steps = np.linalg.inv(basis), 0
    while True:
        times = inverse @ demand
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out, steps = int(ratio.argmin()), steps + 1
        basis[:, out] = pattern
        if steps % REFRESH:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(basis)
    patterns = basis.T.round().astype(np.int64)
    uses = np.floor(np.maximum(times, 0)).astype(np.int64)
    while ((left := counts - uses @ patterns) < 0).any():  # by the unevenness above
        uses[np.flatnonzero((patterns[:, left < 0].sum(axis=1) > 0) & (uses > 0))[0]] -= 1
    extra = []
    while left.any():  # what rounding leaves: the largest that fits goes first
        pattern, room = np.zeros(n, dtype=np.int64), capacity
        for i in range(n - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times_over = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left = left - times_over * pattern
        extra.append((pattern, times_over))
    patterns = np.vstack([patterns, *[p for p, _ in extra]])
    uses = np.concatenate([uses, np.array([t for _, t in extra], dtype=np.int64)])
    return patterns[uses > 0], uses[uses > 0]


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Numbers the pieces of each length class from 0, without sorting a class in one task."""
    parts = max(8, -(-total // RANKED))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("class", "part").agg(F.count("*").alias("n"))
               .select(F.col("class").alias("c"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("class", "part").orderBy("doc_id", "start", "ids_crc32")
    return (dealt.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, (F.col("class") == F.col("c")) & (F.col("part") == F.col("p")))
            .withColumn("rank", F.col("ahead") + F.col("place")).drop("part", "place", "c", "p", "ahead"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``tokenizer`` is the path of a byte-level BPE file that every executor
    can read.  A null text counts as empty and is one end token.  Documents
    longer than ``capacity`` are cut into full pieces and a rest.  Repeated
    rows are packed once each.  No sequence holds more than ``capacity``
    tokens, and its pieces follow each other without a gap.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    grain = GRAIN if capacity % GRAIN == 0 else 1
    pieces = written(token_pieces(docs, tokenizer, capacity, id_col, text_col)
                     .withColumn("class", F.ceil(F.col("length") / grain).cast("long")), "pack-pieces")
    counts = {r["class"]: r["n"] for r in pieces.groupBy("class").agg(F.count("*").alias("n")).collect()}
    classes = np.array(sorted(counts), dtype=np.int64)
    patterns, uses = cutting_plan(classes, np.array([counts[c] for c in classes]), capacity // grain)
    first = np.concatenate([[0], np.cumsum(uses)])
    # Per class: the patterns that hold it, and how many of its pieces earlier patterns take.
    slots = {}
    for i, c in enumerate(classes.tolist()):
        using = np.flatnonzero(patterns[:, i])
        slots[c] = (using, patterns[using, i], np.concatenate([[0], np.cumsum(patterns[using, i] * uses[using])]))

    @F.pandas_udf("long")
    def sequence(kind: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(kind), dtype=np.int64)
        kinds, ranks = kind.to_numpy(), rank.to_numpy()
        for c in np.unique(kinds):
            mine = kinds == c
            using, each, taken = slots[int(c)]
            at = np.searchsorted(taken, ranks[mine], side="right") - 1
            out[mine] = first[using[at]] + (ranks[mine] - taken[at]) // each[at]
        return pd.Series(out)

    placed = _ranked(pieces, sum(counts.values())).withColumn("sequence_id", sequence("class", "rank"))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("long").alias("offset"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), default_tokenizer())
