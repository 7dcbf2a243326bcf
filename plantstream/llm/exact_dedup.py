"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every part of the corpus (a *sender*) sorts the fingerprints of its texts and
sends each *owner* of a fingerprint range one Golomb-coded list, a few bytes a
text.  Owners answer each sender with a bitmap: bit i says whether the i-th
fingerprint also occurs elsewhere.  Only the texts so marked are shuffled, and
their bytes decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD_SPACE, keep_rows, quoted, read_table, text_identity, written

# Fingerprints an owner handles at most, on average; more owners take the rest.
OWNER_SHARE = 400_000
# Chance, as a power of two, that a unique text is sent on for a byte comparison.
FALSE_ALARM_BITS = 16


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb-Rice coded gaps.

    The unary quotients and the fixed-width remainders lie in two separate
    streams, so both can be read back without a loop.
    """
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if n == 0:
        return np.array([0, 0, 0], dtype="<u8").tobytes()
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = max(1.0, float(values[-1]) / n)
    width = max(0, int(math.log2(mean * math.log(2) + 1e-9)) if mean > 1.5 else 0)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + n, dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = np.packbits(unary).tobytes()
    return np.array([n, width, len(head)], dtype="<u8").tobytes() + head + np.packbits(rest).tobytes()


def golomb_decode(blob: bytes) -> np.ndarray:
    n, width, head = (int(x) for x in np.frombuffer(blob, dtype="<u8", count=3))
    if n == 0:
        return np.empty(0, dtype=np.uint64)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(blob, np.uint8, head, 24)))[:n]
    gaps = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1)
    if width:
        bits = np.unpackbits(np.frombuffer(blob, np.uint8, offset=24 + head), count=n * width).reshape(n, width)
        rest = np.zeros(n, dtype=np.uint64)
        for i in range(width):
            rest = (rest << np.uint64(1)) | bits[:, i]
        gaps = (gaps << np.uint64(width)) | rest
    return np.cumsum(gaps, dtype=np.uint64)


def _suspects(prints: DataFrame, total: int) -> DataFrame:
    """Fingerprints (sender, print) that occur at least twice in ``prints``."""
    owners = max(8, -(-total // OWNER_SHARE))
    bits = min(60, max(8, total.bit_length()) + FALSE_ALARM_BITS)
    drop = np.uint64(60 - bits)
    span = np.uint64(-(-(1 << bits) // owners))

    def shares(values: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shortened fingerprints, how often each occurs here, and their owners."""
        own, counts = np.unique(values.to_numpy().astype(np.uint64) >> drop, return_counts=True)
        return own, counts, (own // span).astype(np.int64)

    def send(part: pd.DataFrame) -> pd.DataFrame:
        own, counts, owner = shares(part["print"])
        rows = []
        for o in np.unique(owner):
            mine = owner == o
            rows.append((int(part["sender"].iloc[0]), int(o), golomb_encode(own[mine] - np.uint64(o) * span),
                         np.packbits(counts[mine] > 1).tobytes()))
        return pd.DataFrame(rows, columns=["sender", "owner", "coded", "twice_here"])

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        decoded = [golomb_decode(x) for x in lists["coded"]]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(d)).astype(bool)
                 for x, d in zip(lists["twice_here"], decoded)]
        values, counts = np.unique(np.concatenate(decoded), return_counts=True)
        repeated = np.union1d(values[counts > 1], np.concatenate([d[t] for d, t in zip(decoded, twice)]))
        return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"],
                             "bitmap": [np.packbits(np.isin(d, repeated)).tobytes() for d in decoded]})

    def mark(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if part.empty:
            return pd.DataFrame({"print": pd.Series(dtype="int64")})
        own, _, owner = shares(part["print"])
        found = []
        for o, bitmap in zip(answers["owner"], answers["bitmap"]):
            mine = own[owner == o]
            found.append(mine[np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(mine)).astype(bool)])
        short = part["print"].to_numpy().astype(np.uint64) >> drop
        return pd.DataFrame({"print": np.unique(part["print"][np.isin(short, np.concatenate(found))])})

    answers = (prints.groupBy("sender").applyInPandas(send, "sender long, owner long, coded binary, twice_here binary")
               .groupBy("owner").applyInPandas(answer, "sender long, owner long, bitmap binary"))
    return prints.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(mark, "print long").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, telling which copy of its text stays.

    Texts are equal when they are identical after ASCII white space is
    deleted; a null text counts as empty, and all empty texts are equal.  Of
    equal texts the row with the most characters stays, then the smallest id
    (null ids last).  Rows that repeat both id and text are all marked alike;
    :func:`drop_exact_duplicates` leaves one of them.  An empty table gives an
    empty result.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 and text_key.
    """
    text = F.coalesce(quoted(text_col), F.lit(""))
    rows = docs.select(quoted(id_col).alias("doc_id"), text.alias("text"), text_identity(quoted(text_col)).alias("text_key"))
    rows = rows.withColumn("bare", F.translate("text", WORD_SPACE, ""))
    digests = written(rows.select("doc_id", "text_key", F.sha2("bare", 256).alias("sha"),
                                  F.char_length("text").alias("n_chars"),
                                  F.spark_partition_id().cast("long").alias("sender")), "exact-digests")
    first = F.conv(F.substring("sha", 1, 15), 16, 10).cast("long")
    suspects = _suspects(digests.select("sender", first.alias("print")), digests.count())
    named = (digests.withColumn("print", first).join(suspects, "print", "left_semi")
             .select("doc_id", "text_key", "sha", "n_chars"))
    # The bytes decide: equal digests are grouped by the text itself, counted before the shuffle.
    texts = (rows.select("doc_id", "text_key", "bare", F.char_length("text").alias("n_chars")).join(named.select("doc_id", "text_key").distinct().withColumnsRenamed(
        {"doc_id": "s_id", "text_key": "s_key"}),
        F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_key") == F.col("s_key")), "left_semi")
        .withColumn("sha", F.sha2("bare", 256))
        .groupBy("sha", "bare", "n_chars").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")))
    best = F.min(F.struct((-F.col("n_chars")).alias("size"), F.col("id").isNull().alias("last"), "id"))
    differ = F.min("bare") != F.max("bare")
    groups = (texts.groupBy("sha").agg(best.alias("best"), F.sum("n").alias("group_size"), differ.alias("differ"))
              .where(F.col("group_size") > 1)
              .select("sha", F.col("best.id").alias("keep"), "group_size",
                      F.when(F.col("differ"), F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("boolean"))
                      .otherwise(True).alias("grouped")))
    keep = F.when(F.col("grouped"), F.col("keep")).otherwise(F.col("doc_id"))
    return (digests.join(groups, "sha", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("sha").alias("text_sha256"), "text_key"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    # Written first, so that the texts moved to find copies leave the disk before those moved to keep rows take it.
    kept = written(exact_duplicates(docs, id_col, text_col).where("kept").select("doc_id", "text_key"), "exact-kept")
    return keep_rows(docs, kept, id_col, text_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text in ``documents`` stays, one row per document."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("text_key")


# The same result stated in DuckDB's SQL over a view named documents.
DOCUMENT_COPIES_SQL = r"""
with t as (
  select doc_id, length(coalesce(text, '')) as n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents)
select doc_id,
       first_value(doc_id) over (partition by text_sha256 order by n_chars desc, doc_id
                                 rows between unbounded preceding and unbounded following) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = first_value(doc_id) over (partition by text_sha256 order by n_chars desc, doc_id
                                 rows between unbounded preceding and unbounded following) as kept,
       text_sha256
from t
"""
