"""Repeated deliveries: redelivered records, byte-identical resends, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.records import decode_records
from . import base


# Reference SQL of redelivered_records over a table named shard_records.
REDELIVERED_RECORDS_SQL = """
SELECT shard_id, sequence_number, min(arrival_ts) AS arrival_ts, count(*) AS copies
FROM shard_records
GROUP BY shard_id, sequence_number
HAVING count(*) > 1
"""


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, sequence number) pairs delivered more than once."""
    r = base.shard_records(spark, folder)
    return (r.groupBy("shard_id", "sequence_number")
            .agg(F.min("arrival_ts").alias("arrival_ts"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Producers that sent byte-identical data as separate records.

    Records are grouped by (partition key, SHA-256 of the bytes); the digest
    stands in for the bytes in the shuffle."""
    r = base.shard_records(spark, folder).select(
        "partition_key", F.sha2("data", 256).alias("data_sha256"), "shard_id", "sequence_number", "arrival_ts")
    once = r.dropDuplicates(["shard_id", "sequence_number"])
    return (once.groupBy("partition_key", "data_sha256")
            .agg(F.count("*").alias("records"), F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .where(F.col("records") >= 2))


def dedup(records: DataFrame) -> DataFrame:
    """One row per (partition key, data): the earliest by arrival, shard, sequence.

    ``min`` over a struct is a partial aggregate, so a hot producer's copies
    are reduced in every task before the shuffle.
    """
    first = F.min(F.struct("arrival_ts", "shard_id", "sequence_number"))
    return (records.groupBy("partition_key", "data").agg(first.alias("f"))
            .select("f.shard_id", "f.sequence_number", "partition_key", "f.arrival_ts", "data"))


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stream with each message once, written as a table and read back."""
    out = f"{job_dir(spark, 'dedup_readings')}/records"
    dedup(base.shard_records(spark, folder)).write.mode("overwrite").parquet(out)
    d = spark.read.parquet(out)
    return decode_records(d).select("shard_id", "sequence_number", "partition_key", "arrival_ts", "value")
