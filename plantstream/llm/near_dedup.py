"""Near-duplicates by SetSketch registers, banding, likelihood and a full check.

A document is the set of its word shingles.  Its sketch holds, for each
register, the smallest of its shingles' exponential hash values on an
exponentially spaced scale, so sketches of parts merge by taking the maximum.
Documents that agree on all registers of a band become candidates, the joint
likelihood of two sketches drops the hopeless ones, and the full shingle sets
decide about the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import keep_rows, quoted, read_table, text_identity, written
from .graph import connected

# Sets that share 80 per cent meet in a band with a chance of over 0.9999.  Shorter bands would
# also bring together unrelated sets, and the more of them the larger the corpus.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
# Spacing of the register scale, and its number of steps above zero.
BASE, STEPS = 1.1, 254
# Standard errors below the wanted similarity at which an estimate rules a pair out.
SLACK = 5.0
# Turns end when one links fewer than one node in so many.
YIELD = 100
# Shingles are counted together in so many cells, to put them in order of rarity.
CELLS = 1 << 16
# Leading shingles remembered before each one, to tell whether two sets have met before.
EARLIER = 3
# Text bytes hashed at once.
CHUNK = 4_000_000

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0xD6E8FEB86659FD93
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, f, dtype=np.uint64)], dtype=np.uint64)
                              for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return _POWERS[size]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (and end)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(data))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], dtype=np.uint64)]
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    firsts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return hashes, np.searchsorted(starts, firsts)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle is one shingle; without words its set is empty.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    at = 0
    while at < len(raw):
        end, size = at, 0
        while end < len(raw) and (end == at or size + len(raw[end]) <= CHUNK):
            size += len(raw[end])
            end += 1
        hashes, bounds = word_hashes(raw[at:end])
        joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for i in range(words):
            joined = _mixed(joined + hashes[i:i + len(joined)] + _STEP)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(joined[a:b - words + 1])
            elif b > a:
                short = np.zeros(1, dtype=np.uint64)
                for h in hashes[a:b]:
                    short = _mixed(short + h + _STEP)
                yield _mixed(short + np.uint64(b - a))
            else:
                yield np.empty(0, dtype=np.uint64)
        at = end


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Register values of a non-empty set.

    Each shingle sends a Poisson stream of points to random registers, which
    gives every register an independent exponential value per shingle.  Only
    as many points are drawn as can still matter.
    """
    points = -(-12 * REGISTERS // len(shingles))
    while True:
        seeds = shingles[:, None] + _STEP * np.arange(1, points + 1, dtype=np.uint64)
        drawn = _mixed(seeds)
        register = ((drawn & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)).astype(np.int64)
        gaps = -np.log(((drawn >> np.uint64(16)).astype(np.float64) + 0.5) * 2.0 ** -48)
        values = np.cumsum(gaps, axis=1)
        least = np.full(REGISTERS, np.inf)
        np.minimum.at(least, register.ravel(), values.ravel())
        if least.max() <= values[:, -1].min():
            break
        points *= 2
    # Values are per register: a stream of rate one is spread over all registers.
    scale = np.floor(1 - np.log(least / REGISTERS) / np.log(BASE)) + 60
    return np.clip(scale, 0, STEPS + 1).astype(np.uint8)


def band_keys(registers: np.ndarray) -> np.ndarray:
    rows = registers.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = keys * np.uint64(256) + rows[:, i]
    return _mixed(keys + _STEP).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum likelihood of the Jaccard similarity, given both sketches (rows) and set sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = p(u - v * grid), p(v - u * grid)
    tiny = 1e-12
    fit = (more * np.log(above + tiny) + less * np.log(below + tiny)
           + (REGISTERS - more - less) * np.log(np.maximum(1 - above - below, 0) + tiny))
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: set size, a number for its set (node), band keys and registers; nulls for empty sets."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for s in shingle_sets(part["text"].tolist(), words):
                if len(s):
                    registers = sketch(s)
                    node = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                    out.append((len(s), node, band_keys(registers), registers.tobytes()))
                else:
                    out.append((0, None, None, None))
            made = pd.DataFrame(out, columns=["n_shingles", "node", "bands", "registers"], index=part.index)
            made["node"] = made["node"].astype("Int64")
            yield pd.concat([part[["doc_id", "text_key"]], made], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, text_key long, n_shingles long, node long, "
                                 "bands array<long>, registers binary")


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that their sketches don't rule out."""
    bound = similarity - SLACK * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    @F.pandas_udf("boolean")
    def likely(ra: pd.Series, rb: pd.Series, na: pd.Series, nb: pd.Series) -> pd.Series:
        if not len(ra):
            return pd.Series(dtype=bool)
        a, b = (np.frombuffer(b"".join(r), np.uint8).reshape(len(r), REGISTERS) for r in (ra, rb))
        return pd.Series(estimated_similarity(a, b, na.to_numpy(float), nb.to_numpy(float)) >= bound)

    side = lambda x: nodes.select(F.col("node").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
    fits = F.least("na", "nb") >= F.greatest("na", "nb") * similarity
    return (pairs.join(side("b"), "b").join(side("a"), "a").where(fits)
            .where(likely("ra", "rb", "na", "nb")).select("a", "b"))


def _full_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each wanted node."""

    def sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"node": part["node"], "shingles": [s.tobytes() for s in shingle_sets(part["text"].tolist(), words)]})

    texts = nodes.join(wanted, "node", "left_semi").select("node", F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
    return written(docs.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
                   .select("node", "text").mapInPandas(sets, "node long, shingles binary")
                   .dropDuplicates(["node"]), "near-sets")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    side = lambda x: full.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}"))
    return written(pairs.join(side("b"), "b").join(side("a"), "a").where(similar("sa", "sb")).select("a", "b"), "near-links")


def _hub_pairs(banded: DataFrame, turn: int) -> DataFrame:
    """Pairs of every node with one member of its band, its hub; each turn picks another.

    The first hub of a band is the node that shares bands with the most others:
    copies that were changed in different places are less like each other than
    like their original.  ``banded`` has the columns band, node, reach and
    label; pairs of one label are left out.
    """
    order = int(np.random.default_rng(turn).integers(-(1 << 63), (1 << 63) - 1))
    other = F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order))
    hubs = banded.groupBy("band").agg((other if turn else F.max(F.struct("reach", "node"))["node"]).alias("hub"))
    asked = banded.join(hubs, "band").select("node", "label", "hub").distinct()
    labels = banded.select(F.col("node").alias("hub"), F.col("label").alias("theirs")).distinct()
    return (asked.join(labels, "hub").where("label != theirs")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def _rare_pairs(apart: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes with different labels that share one of their rarest shingles.

    Sets that share ``percent`` per cent of their union must, whatever the
    order, share one of their first shingles.  In order of rarity, documents
    that have only a common passage in common don't meet.
    """
    labels = apart.select("node", "label").distinct()
    sets = full.join(labels, "node")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(CELLS, dtype=np.int64)
        for part in parts:
            for s in part["shingles"]:
                seen += np.bincount((np.frombuffer(s, np.uint64) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pd.DataFrame({"cell": np.flatnonzero(seen), "n": seen[seen > 0]})

    counted = sets.select("shingles").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(CELLS, dtype=np.int64)
    common[counted["cell"]] = counted["n"]

    def first(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for node, label, s in zip(part["node"], part["label"], part["shingles"]):
                s = np.frombuffer(s, np.uint64)
                order = np.lexsort((s, common[(s % np.uint64(CELLS)).astype(np.int64)]))
                lead = len(s) - -(-len(s) * percent // 100) + 1
                led = np.r_[np.full(EARLIER, node), s[order[:lead]].view(np.int64)]
                yield pd.DataFrame({"shingle": led[EARLIER:], "node": node, "label": label, "n": len(s), "left": len(s) - np.arange(lead),
                                    **{f"before{i}": led[i:i + lead] for i in range(EARLIER)}})

    leads = written(sets.select("node", "label", "shingles").mapInPandas(
        first, "shingle long, node long, label long, n long, left long, " + ", ".join(f"before{i} long" for i in range(EARLIER))), "near-leads")
    side = lambda x: leads.select("shingle", F.col("node").alias(x), F.col("label").alias(f"l{x}"), F.col("n").alias(f"n{x}"),
                                  F.col("left").alias(f"r{x}"), *[F.col(f"before{i}").alias(f"before{i}{x}") for i in range(EARLIER)])
    left, right = side("a"), side("b")
    # After the first shared shingle, as many must be left as the sets have to share.
    fits = F.least("ra", "rb") * (100 + percent) >= (F.col("na") + F.col("nb")) * percent
    # A pair is found once for each shingle that both lead with.  Finds that visibly aren't its first one are left out.
    again = reduce(or_, [F.col(f"before{i}a") == F.col(f"before{j}b") for i in range(EARLIER) for j in range(EARLIER)])
    return left.join(right, (left["shingle"] == right["shingle"]) & (F.col("a") < F.col("b")) & (F.col("la") != F.col("lb"))
                     & fits & ~again).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row with the group of near-duplicates it belongs to.

    A text is lower-cased (A to Z) and cut into words at ASCII white space;
    its set holds the distinct runs of ``words`` words, or the whole text if
    it is shorter.  Texts are linked when their sets share at least
    ``percent`` per cent of their union, and groups are what links connect.
    A text without words, or a null text, is linked with nothing.
    ``component_id`` is the smallest id of the group, ``kept`` marks its row.

    Copies with equal sets count as one node.  The nodes of a band are compared
    with one of its members at a time, which soon joins even a large group of
    near copies.  Nodes of a band that are still in different groups are then
    compared if they share one of their rarest shingles, as similar sets must.

    Columns: doc_id, n_shingles, component_id, kept and text_key.
    """
    rows = docs.select(quoted(id_col).alias("doc_id"), quoted(text_col).alias("text"),
                       text_identity(quoted(text_col)).alias("text_key"))
    sketches = written(_sketches(rows, words), "near-sketches")
    nodes = written(sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("one"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("registers").alias("registers"))
        .select("node", "one.doc_id", "one.text_key", "n_shingles", "bands", "registers"), "near-nodes")

    banded = nodes.select(F.explode("bands").alias("band"), "node")
    full_bands = banded.groupBy("band").count().where("count > 1")
    reach = F.sum("count").over(Window.partitionBy("node"))
    shared = written(banded.join(full_bands, "band").select("band", "node", reach.alias("reach")), "near-bands")
    full = _full_sets(rows, nodes, shared.select("node").distinct(), words)

    apart = shared.withColumn("label", F.col("node"))
    links, turn, rest = None, 0, False
    while True:
        pairs = _rare_pairs(apart, full, percent) if rest else _hub_pairs(apart, turn)
        found = _confirmed(_likely(pairs, nodes, percent / 100), full, percent)
        links = found if links is None else links.union(found)
        groups = connected(links)
        if rest:
            break
        labelled = shared.join(groups, "node", "left").select("band", "node", "reach", F.coalesce("group", "node").alias("label"))
        split = labelled.groupBy("band").agg((F.min("label") != F.max("label")).alias("split")).where("split").select("band")
        apart = written(labelled.join(split, "band", "left_semi"), "near-apart")
        turn, rest = turn + 1, found.count() * YIELD <= full.count()

    members = sketches.join(groups, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("group", "node").alias("group"))
    heads = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("head"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("head"))
    return members.join(heads, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept."""
    kept = near_duplicates(docs, words, percent, id_col, text_col).where("kept")
    return keep_rows(docs, kept, id_col, text_col)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share 80 per cent of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4).drop("text_key")
