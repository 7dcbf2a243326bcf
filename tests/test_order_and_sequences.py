"""Skew-tolerant helpers against direct computations on small made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from plantstream.operators.order_stats import exact_quantiles
from plantstream.operators.sequences import running_sum, with_previous


def _rows(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"
        t = rnd.randint(0, 10 * 86400)  # ten days of seconds
        rows.append((key, t, i, float(rnd.choice([rnd.gauss(0, 10), 5.0, 5.0]))))
    rows.append(("solo", 5, n, None))
    return rows


def test_exact_quantiles(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, i long, v double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"p01": 0.01, "p50": 0.5, "p99": 0.99}).collect()}
    by = {}
    for k, _, _, v in rows:
        if v is not None:
            by.setdefault(k, []).append(v)
    for k, vals in by.items():
        s = sorted(vals)
        for name, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            r = max(1, math.ceil(q * len(s)))
            assert got[k][name] == s[r - 1], (k, name)
    assert "solo" not in got


def test_previous_and_running_sum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, i long, v double").withColumn("one", F.lit(1))
    bucket = F.floor(F.col("t") / 86400)
    out = with_previous(df, ["k"], ["t", "i"], ["i"], bucket)
    out = running_sum(out, ["k"], ["t", "i"], "one", bucket, "pos").collect()
    got = {r["i"]: (r["prev_i"], r["pos"]) for r in out}
    by = {}
    for k, t, i, _ in rows:
        by.setdefault(k, []).append((t, i))
    for k, seq in by.items():
        seq.sort()
        for pos, (t, i) in enumerate(seq):
            assert got[i] == ((seq[pos - 1][1] if pos else None), pos + 1)
