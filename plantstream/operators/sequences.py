"""Ordered-sequence helpers that stay balanced when one key is very hot.

Per-key window functions put a key's whole history in one task; a device
sending a third of all records would then serialize a third of the data.
These helpers split each key's sequence into time buckets (partitioned by
key *and* bucket), solve the problem inside every bucket, and stitch bucket
boundaries together with a small per-(key, bucket) summary.  The bucket must
be monotonic in the sort order (it is derived from the first sort column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names):
    return [F.col(n) for n in names]


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row
    of the same key in ``order`` (null on a key's first row).

    Rows are ordered within (key, bucket) partitions; the first row of a
    bucket takes its predecessor from the last row of the key's nearest
    earlier non-empty bucket, found through a per-bucket summary.
    """
    b = "_bucket"
    d = df.withColumn(b, bucket)
    order_struct = F.struct(*_cols(order), *[F.col(c).alias(f"_c_{c}") for c in carry])
    w = Window.partitionBy(*_cols(keys), F.col(b)).orderBy(*_cols(order))
    for c in carry:
        d = d.withColumn(f"_in_{c}", F.lag(c).over(w))
    d = d.withColumn("_first", F.row_number().over(w) == 1)
    summary = (df.withColumn(b, bucket).groupBy(*keys, b)
               .agg(F.max(order_struct).alias("_last")))
    wb = Window.partitionBy(*_cols(keys)).orderBy(F.col(b))
    summary = summary.select(*keys, b, F.lag("_last").over(wb).alias("_before"))
    d = d.join(summary, on=[*keys, b], how="left")
    for c in carry:
        d = d.withColumn(prefix + c, F.when(F.col("_first"), F.col(f"_before._c_{c}"))
                         .otherwise(F.col(f"_in_{c}")))
    return d.drop(b, "_first", "_before", *[f"_in_{c}" for c in carry])


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over each key in ``order``
    (inclusive), computed per (key, bucket) plus the totals of earlier buckets."""
    b = "_bucket"
    d = df.withColumn(b, bucket)
    w = (Window.partitionBy(*_cols(keys), F.col(b)).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.sum(value).over(w))
    totals = d.groupBy(*keys, b).agg(F.sum(value).alias("_total"))
    wb = (Window.partitionBy(*_cols(keys)).orderBy(F.col(b))
          .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*keys, b, F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_offset"))
    # Both sides already lie together; there can be too many buckets to send to every task.
    d = d.join(totals.hint("merge"), on=[*keys, b], how="left")
    return d.withColumn(out, F.col("_local") + F.col("_offset")).drop(b, "_local", "_offset")
