"""Shared inputs of the jobs: landed tables and the labelled message frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import PLANT_TIME_ZONE, local_date, window_start
from ..operators.messages import category_is, label_messages, normalized_id
from ..session import configure, table_path
from ..sources.archive import read_archive_lines
from ..sources.mqtt import read_mqtt_messages, read_subscriptions
from ..sources.records import decode_records, read_shard_records


def shard_records(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_shard_records(spark, table_path(folder, "shard_records"))


def mqtt_messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_mqtt_messages(spark, table_path(folder, "mqtt_messages"))


def subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_subscriptions(spark, table_path(folder, "mqtt_subscriptions"))


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_archive_lines(spark, table_path(folder, "archive_lines"))


def labelled(records: DataFrame, heart_rate_rule: bool = True) -> DataFrame:
    """Every record decoded, parsed, stamped, validated, labelled and routed."""
    return label_messages(decode_records(records), heart_rate_rule=heart_rate_rule)


def messages(spark: SparkSession, folder: str, heart_rate_rule: bool = True) -> DataFrame:
    return labelled(shard_records(spark, folder), heart_rate_rule)


def objects(spark: SparkSession, folder: str) -> DataFrame:
    return messages(spark, folder).where(F.col("is_object"))


def equipment(df: DataFrame) -> DataFrame:
    """Equipment messages with their archive key, arrival hour and bucket path.

    The hour follows arrival (the archive's clock), so a reading made at 23:59
    and arriving after midnight Seoul time files under the next day.
    """
    e = df.where(F.col("is_object") & category_is("EQUIPMENT"))
    return with_bucket(e)


def with_bucket(e: DataFrame, clock: str = "arrival_ts", minutes: int = 60, zone: str = PLANT_TIME_ZONE) -> DataFrame:
    e = (e.withColumn("zone_key", normalized_id(F.col("zone_id")))
         .withColumn("equip_key", normalized_id(F.col("equip_id")))
         .withColumn("window_start", window_start(F.col(clock), minutes)))
    path = F.concat(F.lit("date="), F.date_format(local_date(F.col("window_start"), zone), "yyyy-MM-dd"),
                    F.lit("/zone_id="), F.col("zone_key"), F.lit("/equip_id="), F.col("equip_key"))
    return e.withColumn("bucket_path", path)


def equipment_readings(df: DataFrame) -> DataFrame:
    """Equipment rows with a fault label (valid value of a known sensor type)."""
    return (with_bucket(df.where(F.col("is_object") & category_is("EQUIPMENT") & F.col("faulty").isNotNull()))
            .withColumn("sensor_lc", F.lower("sensor_type")))
