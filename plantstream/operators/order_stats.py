"""Exact order statistics per group without holding a group in one task.

``percentile_approx`` is a mergeable sketch with partial aggregation, but
its answer is only near the requested rank.  To get the exact value at rank
r, the sketch brackets r between two values lo and hi; one more aggregation
counts the values below lo, and only the few values inside [lo, hi] are
sorted to pick the exact one.  Groups whose bracket missed fall back to an
unbounded bracket, so the answer is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

ACCURACY = 10000


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    quantiles: dict[str, float], accuracy: int = ACCURACY) -> DataFrame:
    """Per group of ``keys``: ``n`` and, for each ``name -> q``, the ``value`` at
    1-based rank ``max(1, ceil(q * n))`` in ascending order (nulls ignored).

    The smallest value with at least a fraction q of the group at or below it
    is exactly that rank, so ``q = 0.5`` gives the lower median.
    """
    v = F.col(value)
    base = stored(df.where(v.isNotNull()).select(*keys, v.alias("_v")), "order_statistics")
    names = list(quantiles)
    margin = 3.0 / accuracy
    probs = []
    for name in names:
        q = float(quantiles[name])
        probs += [max(0.0, q - margin), min(1.0, q + margin)]
    sk = base.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
    )
    cols = [*[F.col(k) for k in keys], F.col("n")]
    for i, name in enumerate(names):
        q = float(quantiles[name])
        lo_p, hi_p = probs[2 * i], probs[2 * i + 1]
        cols += [F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1)).cast("long").alias(f"_r_{name}"),
                 (F.element_at("_q", 2 * i + 1) if lo_p > 0 else F.lit(None).cast("double")).alias(f"_lo_{name}"),
                 (F.element_at("_q", 2 * i + 2) if hi_p < 1 else F.lit(None).cast("double")).alias(f"_hi_{name}")]
    bounds = sk.select(*cols)
    out = bounds.select(*keys, "n")
    for name in names:
        out = out.join(_pick(base, bounds, keys, name), on=keys, how="left")
    return out.select(*keys, "n", *names)


def _pick(base: DataFrame, bounds: DataFrame, keys: list[str], name: str) -> DataFrame:
    r, lo, hi = f"_r_{name}", f"_lo_{name}", f"_hi_{name}"
    b = bounds.select(*keys, r, lo, hi)
    j = base.join(b, on=keys, how="inner")
    below = (F.col(lo).isNotNull()) & (F.col("_v") < F.col(lo))
    inside = (F.col(lo).isNull() | (F.col("_v") >= F.col(lo))) & (F.col(hi).isNull() | (F.col("_v") <= F.col(hi)))
    counts = j.groupBy(*keys).agg(
        F.sum(F.when(below, 1).otherwise(0)).alias("_below"),
        F.sum(F.when(inside, 1).otherwise(0)).alias("_inside"),
    )
    b2 = b.join(counts, on=keys).withColumn(
        "_ok", (F.col("_below") < F.col(r)) & (F.col(r) <= F.col("_below") + F.col("_inside")))
    # Groups whose bracket missed the rank take the whole range instead.
    b2 = b2.select(*keys, r,
                   F.when(F.col("_ok"), F.col(lo)).alias(lo),
                   F.when(F.col("_ok"), F.col(hi)).alias(hi),
                   F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"))
    j2 = base.join(b2, on=keys, how="inner").where(
        (F.col(lo).isNull() | (F.col("_v") >= F.col(lo))) & (F.col(hi).isNull() | (F.col("_v") <= F.col(hi))))
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("_v"))
    picked = (j2.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == F.col(r) - F.col("_below"))
              .select(*keys, F.col("_v").alias(name)))
    return picked
