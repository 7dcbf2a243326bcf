"""Frequent values by mergeable summaries of fixed size.

A summary holds at most ``size`` values with counts.  When it grows larger,
the count of the first value too many is taken from all, and those left with
nothing go.  A count is then at most one part in ``size`` of all rows too low,
however the summaries of the tasks are merged, and no step holds a row for
every value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortened(counts: pd.Series, size: int) -> pd.Series:
    if len(counts) <= size:
        return counts
    counts = counts - counts.nlargest(size + 1).iloc[-1]
    return counts[counts > 0]


def frequent_values(df: DataFrame, column: str, size: int = 2000) -> DataFrame:
    """Values of a text ``column`` with estimated counts, at most the true ones and too low by rows / ``size`` at most.

    Every value that more than that many rows have is among them.  Nulls don't count.
    """
    # Summaries are merged in two steps, so that no task reads more of them than about the root of their number.
    lanes = int(df.rdd.getNumPartitions() ** 0.5) + 1

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.Series(dtype="int64")
        for part in parts:
            found = shortened(found.add(part["value"].value_counts(), fill_value=0), size)
        yield pd.DataFrame({"value": found.index.astype(object), "estimate": found.to_numpy(dtype="int64")})

    def merge(_key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return shortened(part.groupby("value")["estimate"].sum(), size).reset_index()

    kind = "value string, estimate long"
    first = df.select(F.col(column).alias("value")).where("value is not null").mapInPandas(count, kind)
    for lane in (F.pmod(F.spark_partition_id(), F.lit(lanes)), F.lit(0)):
        first = first.groupBy(lane.alias("lane")).applyInPandas(merge, kind)
    return first
