"""A keyed table that absorbs batches by merge (upsert), with exactly-once batches.

Each applied batch writes a complete new version of the table under
``<root>/v=<n>`` and then a marker file named by its number, so readers never see a
half-written version and a failed batch leaves the previous one in force.
The record ids already merged are kept beside the table, so replaying a batch
(or a record redelivered in a later batch) changes nothing.  All work is
joins and aggregations; nothing passes through the driver.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def current_version(spark: SparkSession, root: str) -> int:
    """The highest published version, 0 before the first."""
    fs, p, _ = _jvm_fs(spark, f"{root}/published")
    if not fs.exists(p):
        return 0
    return max((int(f.getPath().getName()) for f in fs.listStatus(p)), default=0)


def _publish(spark: SparkSession, root: str, version: int) -> None:
    """An empty file named by the version: it is there or not, never half-written, and none is replaced."""
    fs, p, _ = _jvm_fs(spark, f"{root}/published/{version}")
    fs.create(p, False).close()


def read_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table's current version (empty before the first batch)."""
    v = current_version(spark, root)
    if v == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={v}/table")


def read_ids(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Ids merged by all published versions: an append-only log, one folder per batch."""
    v = current_version(spark, root)
    if v == 0:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/ids/v={k}" for k in range(1, v + 1)]
    return spark.read.schema(schema).parquet(*paths)


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, ids: list[str],
                table_schema: str, id_schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Merge the records of ``batch`` not merged before into the table at ``root``.

    ``merge(table, new_records)`` returns the next table.  Returns the new version.
    """
    v = current_version(spark, root)
    seen = read_ids(spark, root, id_schema)
    table = read_table(spark, root, table_schema)
    nxt = v + 1
    # New ids are written first: the version that uses them is published last.
    fresh_ids = batch.select(*ids).dropDuplicates(ids).join(seen, on=ids, how="left_anti")
    fresh_ids.write.mode("overwrite").parquet(f"{root}/ids/v={nxt}")
    fresh_ids = spark.read.schema(id_schema).parquet(f"{root}/ids/v={nxt}")
    fresh = batch.dropDuplicates(ids).join(fresh_ids, on=ids, how="left_semi")
    merge(table, fresh).write.mode("overwrite").parquet(f"{root}/v={nxt}/table")
    _publish(spark, root, nxt)
    return nxt
