"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives each vector a long string of bits, the sides of random
planes on which it lies, and keeps the vectors sorted by that string.  A
query descends in each tree to the vectors that share its longest prefix;
then all trees ascend together, one bit at a time, until it is unlikely that
they still hide a vector as good as the k-th best one found.  Where this would
take a large part of a block, the query is compared with the whole block.
Exact inner products rank the candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import quoted, read_table, written

TREES, DEPTH = 64, 24
# Rows and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096
# Vectors of a block differ in length by about this factor, unless few rows have such lengths.
LENGTH_STEP = 1.05
# Trees ascend until a vector as good as the k-th best found is missed with this chance at most.
MISSED = 0.03
# Candidates, repeats counted, at which a query first looks at its best ones, and the
# share of a block from which on it is compared with all rows.
FIRST_LOOK, WHOLE = 256, 1 / 8
# Queries compared with a whole block at once.
TOGETHER = 256


class PrefixForest:
    """Sorted arrays of hash strings over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).normal(size=(TREES * DEPTH, vectors.shape[1] + 1))
        squares = (vectors ** 2).sum(axis=1)
        self.longest = np.sqrt(squares.max())
        # One more coordinate gives all rows the same length, so that a small angle means a large product.
        self.strings = self._strings(np.column_stack([vectors, np.sqrt(squares.max() - squares)]))
        self.order = np.argsort(self.strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(self.strings, self.order, axis=1)

    def _strings(self, points: np.ndarray) -> np.ndarray:
        """One row of DEPTH-bit strings per tree."""
        weights = 1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64)
        return np.stack([(points @ self.planes[t * DEPTH:(t + 1) * DEPTH].T > 0) @ weights for t in range(TREES)])

    def missed(self, cosine: float, bits: int) -> float:
        """The chance that a row at this angle shares ``bits`` bits with the query in no tree."""
        return (1 - (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** bits) ** TREES

    def candidates(self, queries: np.ndarray, k: int) -> dict[int, np.ndarray]:
        """Row numbers by query, for the queries that need only a small part of the rows.

        They hold each of the k best rows besides the query itself with a chance of 1 - MISSED or more.
        """
        strings, lengths = self._strings(np.column_stack([queries, np.zeros(len(queries))])), np.linalg.norm(queries, axis=1)
        todo, look, done = np.arange(len(queries)), np.full(len(queries), max(FIRST_LOOK, 2 * k)), {}
        for dropped in range(DEPTH):
            prefix = strings[:, todo] >> dropped
            low = np.stack([np.searchsorted(self.strings[t], prefix[t] << dropped) for t in range(TREES)])
            high = np.stack([np.searchsorted(self.strings[t], (prefix[t] + 1) << dropped) for t in range(TREES)])
            offered = (high - low).sum(axis=0)
            for i in np.flatnonzero((offered >= look[todo]) & (offered <= WHOLE * len(self.vectors))):
                q = int(todo[i])
                found = np.unique(np.concatenate([self.order[t, low[t, i]:high[t, i]] for t in range(TREES)]))
                look[q] = 4 * offered[i]
                if len(found) > k:
                    last = np.partition(self.vectors[found] @ queries[q], -k - 1)[-k - 1]
                    if self.missed(last / (lengths[q] * self.longest), DEPTH - dropped) <= MISSED:
                        done[q] = found
            todo = todo[[int(q) not in done and n <= WHOLE * len(self.vectors) for q, n in zip(todo, offered)]]
            if not len(todo):
                break
        return done


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one block for each of its queries."""
    columns = ["query_id", "vec_id", "score"]
    if rows.empty or queries.empty:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c == "score" else "int64") for c in columns})
    ids, points, asked = rows["id"].to_numpy(), np.stack(rows["vector"]), np.stack(queries["vector"])
    owners, out = queries["id"].to_numpy(), []

    def rank(q: int, found: np.ndarray, rough: np.ndarray) -> None:
        others = ids[found] != owners[q]
        found, rough = found[others], rough[others]
        if len(found) > k:  # with a margin for rounding, as equal vectors must tie exactly
            found = found[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + abs(rough).max())]
        score = (points[found] * asked[q]).sum(axis=1)
        best = np.lexsort((ids[found], -score))[:k]
        out.append(pd.DataFrame({"query_id": owners[q], "vec_id": ids[found][best], "score": score[best]}))

    near = PrefixForest(points).candidates(asked, k) if WHOLE * len(rows) >= FIRST_LOOK else {}
    for q, found in near.items():
        rank(q, found, points[found] @ asked[q])
    rest, everything = np.array([q for q in range(len(asked)) if q not in near], dtype=np.int64), np.arange(len(rows))
    for start in range(0, len(rest), TOGETHER):
        some = rest[start:start + TOGETHER]
        for q, rough in zip(some.tolist(), asked[some] @ points.T):
            rank(q, everything, rough)
    return pd.concat(out)


def length_blocks(counts: dict[int, int]) -> list[tuple[int, int, int]]:
    """For each step of length, given its number of rows: the step, its first block and its number of blocks.

    Steps with few rows share a block with their neighbours.
    """
    plan, blocks, used = [], 0, BLOCK_ROWS
    for step, n in sorted(counts.items()):
        if used + n <= BLOCK_ROWS:
            plan.append((step, blocks - 1, 1))
            used += n
        else:
            own = -(-n // BLOCK_ROWS)
            plan.append((step, blocks, own))
            blocks, used = blocks + own, n if own == 1 else BLOCK_ROWS
    return plan


def usable(vector: Column) -> Column:
    """Neither null, nor zero, nor with null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product found for each query.

    ``is_query`` picks the queries among the rows of ``vectors``; every other
    row is a candidate.  All rows are indexed, in blocks of similar length, and
    every query visits every block.  Rows without an id or with an unusable vector take
    no part; repeated rows count once; vectors shorter than the longest are
    filled up with zeros.  Of equal vectors only the k + 1 smallest ids are
    indexed, as no others can be among the k nearest.  Equal scores go to the
    smaller id.

    Columns: query_id, rank (from 1), vec_id and score.
    """
    vector = quoted(vector_col).cast("array<double>")
    all_rows = vectors.select(quoted(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    all_rows = written(all_rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct(), "nearest-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    step = F.floor(F.log(F.greatest(square, F.lit(1e-300))) / (2 * math.log(LENGTH_STEP)) + 0.5).cast("long")
    facts = all_rows.agg(F.sum(F.col("asks").cast("long")).alias("q"), F.max(F.size("vector")).alias("d")).first()
    plan = length_blocks({r["step"]: r["n"] for r in all_rows.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect()})
    blocks, parts = max([first + own for _, first, own in plan], default=1), -(-(facts["q"] or 1) // BLOCK_QUERIES)
    width = facts["d"] or 0
    places = all_rows.sparkSession.createDataFrame(plan, "step long, first int, own int")
    rows = all_rows.withColumn("step", step).withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    same = Window.partitionBy("vector").orderBy("id")
    indexed = (rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
               .join(F.broadcast(places), "step")
               .select("id", "vector", (F.col("first") + deal(F.col("own"), 1)).alias("block"), every(parts).alias("part")))
    queries = rows.where("asks").select(F.col("id").alias("id"), F.col("vector").alias("vector"),
                                        deal(F.lit(parts), 2).alias("part"), every(blocks).alias("block"))

    found = (indexed.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
             .applyInPandas(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each one whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
