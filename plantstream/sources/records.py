"""Sharded stream records and the message envelope.

A shard record is what a sharded stream (Kinesis-style) delivers: the shard,
a sequence number that grows with arrival within the shard, the producer's
partition key, the arrival time and the message bytes.  All readers use an
explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType, TimestampType

from ..functions.json_fields import decode_utf8

SHARD_RECORD_SCHEMA = StructType([
    StructField("sequence_number", StringType()),
    StructField("shard_id", StringType()),
    StructField("partition_key", StringType()),
    StructField("arrival_ts", TimestampType()),
    StructField("data", BinaryType()),
])


def read_shard_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed shard records (parquet) with the envelope schema."""
    return spark.read.schema(SHARD_RECORD_SCHEMA).parquet(path)


def stream_shard_records(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of shard records landed as parquet files in ``folder``.

    ``max_files_per_trigger`` bounds each micro-batch, the counterpart of a
    per-poll record cap.
    """
    reader = (spark.readStream.schema(SHARD_RECORD_SCHEMA)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``value``: the record bytes decoded as UTF-8, nothing trimmed or parsed."""
    return records.withColumn("value", decode_utf8(F.col("data")))
