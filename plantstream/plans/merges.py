"""Tables kept current by merging one arrival day at a time.

Batches are the Seoul calendar days of arrival.  Each merge is exactly-once
per record id, so replaying a day, or a record redelivered on a later day,
leaves the table unchanged, and the final table equals one pass over all input.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import hour_start, local_date
from ..session import job_dir
from ..sinks.merge_table import merge_batch, read_table
from . import base
from .sequences import ORDER

IDS = ["shard_id", "sequence_number"]
COLUMNS = ["zone_key", "equip_key", *ORDER, "faulty", "label_error"]
ID_SCHEMA = "shard_id string, sequence_number string"

STATUS_SCHEMA = (
    "zone_id string, equip_id string, readings bigint, faults bigint, last_event_ts timestamp, "
    "last_fault_ts timestamp, current_faulty int, updated_date date, "
    "_last struct<event_ts: timestamp, arrival_ts: timestamp, shard_id: string, "
    "sequence_number: string, faulty: int>")

HOURLY_SCHEMA = (
    "zone_id string, equip_id string, hour_start timestamp, readings bigint, labelled bigint, "
    "faults bigint, errors bigint, first_batch date, last_batch date")


def batch_dates(df: DataFrame) -> list:
    """Seoul arrival dates present in ``df`` in order (one small row per day)."""
    return [r[0] for r in df.select(local_date(F.col("arrival_ts")).alias("d")).distinct().orderBy("d").collect()]


def day_batches(spark: SparkSession, messages: DataFrame, dates: list | None) -> Iterator[tuple]:
    """Each Seoul arrival date in order, or each of ``dates``, with its messages.

    They are stored by date first, so that a merge reads its own day and nothing is parsed again."""
    days = messages.select(*COLUMNS, local_date(F.col("arrival_ts")).alias("day"))
    if dates is not None:
        days = days.where(F.col("day").isin(*dates))
    path = job_dir(spark, "day_batches")
    days.write.partitionBy("day").parquet(path)
    days = spark.read.schema(days.schema).parquet(path)
    for d in batch_dates(days) if dates is None else dates:
        yield d, days.where(F.col("day") == F.lit(d)).drop("day")


def _status_merge(batch_date):
    def merge(table: DataFrame, fresh: DataFrame) -> DataFrame:
        n = fresh.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id")).agg(
            F.count("*").alias("n_readings"), F.count(F.when(F.col("faulty") == 1, 1)).alias("n_faults"),
            F.max("event_ts").alias("n_last_event"),
            F.max(F.when(F.col("faulty") == 1, F.col("event_ts"))).alias("n_last_fault"),
            F.max(F.struct(*ORDER, F.col("faulty").cast("int").alias("faulty"))).alias("n_last"))
        j = table.join(n, on=["zone_id", "equip_id"], how="full_outer")
        touched = F.col("n_readings").isNotNull()
        last = F.greatest("_last", "n_last")
        return j.select(
            "zone_id", "equip_id",
            (F.coalesce("readings", F.lit(0)) + F.coalesce("n_readings", F.lit(0))).alias("readings"),
            (F.coalesce("faults", F.lit(0)) + F.coalesce("n_faults", F.lit(0))).alias("faults"),
            F.greatest("last_event_ts", "n_last_event").alias("last_event_ts"),
            F.greatest("last_fault_ts", "n_last_fault").alias("last_fault_ts"),
            last["faulty"].alias("current_faulty"),
            F.when(touched, F.lit(batch_date).cast("date")).otherwise(F.col("updated_date")).alias("updated_date"),
            last.alias("_last"))
    return merge


def merge_equipment_status(spark: SparkSession, root: str, readings: DataFrame, dates: list | None = None) -> DataFrame:
    """Merge ``readings`` (valid equipment readings) day by day into the status table at ``root``."""
    for d, batch in day_batches(spark, readings, dates):
        merge_batch(spark, root, batch, IDS, STATUS_SCHEMA, ID_SCHEMA, _status_merge(d))
    return read_table(spark, root, STATUS_SCHEMA).drop("_last")


def equipment_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment status table after merging every arrival day in order."""
    r = base.equipment_readings(base.messages(spark, folder))
    return merge_equipment_status(spark, job_dir(spark, "equipment_status"), r)


def _hourly_merge(batch_date):
    def merge(table: DataFrame, fresh: DataFrame) -> DataFrame:
        n = fresh.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                          hour_start(F.col("event_ts")).alias("hour_start")).agg(
            F.count("*").alias("n_readings"), F.count("faulty").alias("n_labelled"),
            F.count(F.when(F.col("faulty") == 1, 1)).alias("n_faults"),
            F.count("label_error").alias("n_errors"))
        j = table.join(n, on=["zone_id", "equip_id", "hour_start"], how="full_outer")
        touched = F.col("n_readings").isNotNull()
        d = F.lit(batch_date).cast("date")

        def add(a, b):
            return (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(a)
        return j.select(
            "zone_id", "equip_id", "hour_start",
            add("readings", "n_readings"), add("labelled", "n_labelled"),
            add("faults", "n_faults"), add("errors", "n_errors"),
            F.coalesce("first_batch", F.when(touched, d)).alias("first_batch"),
            F.when(touched, d).otherwise(F.col("last_batch")).alias("last_batch"))
    return merge


def merge_hourly_faults(spark: SparkSession, root: str, equipment: DataFrame, dates: list | None = None) -> DataFrame:
    for d, batch in day_batches(spark, equipment, dates):
        merge_batch(spark, root, batch, IDS, HOURLY_SCHEMA, ID_SCHEMA, _hourly_merge(d))
    return read_table(spark, root, HOURLY_SCHEMA)


def hourly_faults_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly fault table by event hour, merged day by day so late readings correct past hours."""
    e = base.equipment(base.messages(spark, folder))
    return merge_hourly_faults(spark, job_dir(spark, "hourly_faults"), e)
