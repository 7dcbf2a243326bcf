"""Row-level jobs: one output row per input message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.messages import category_is, known_category, labelled_value
from ..sources.records import decode_records
from . import base


def decode_shard_records(spark: SparkSession, folder: str) -> DataFrame:
    """The message envelope: each record's text with its shard, sequence number
    and arrival time.  Redelivered copies are kept."""
    return decode_records(base.shard_records(spark, folder)).select(
        "shard_id", "sequence_number", "arrival_ts", "value")


def parse_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message parsed once, with its strictly typed fields."""
    return base.messages(spark, folder).select(
        "shard_id", "sequence_number", "arrival_ts", "is_object", "category", "sensor_type",
        "val", "zone_id", "equip_id", "utc_ms")


def localize_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time (payload time, else arrival) and Seoul wall-clock text of every object."""
    return base.objects(spark, folder).select(
        "shard_id", "sequence_number", "arrival_ts", "has_utc", "event_ts", "time")


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Known-category readings with their validation error, none dropped."""
    return base.objects(spark, folder).where(known_category()).select(
        "shard_id", "sequence_number", "category", "sensor_type", "val", "label_error")


def environment_danger(spark: SparkSession, folder: str) -> DataFrame:
    """Environment readings with danger level 0/1/2 or their validation error."""
    return base.objects(spark, folder).where(category_is("ENVIRONMENT")).select(
        "shard_id", "sequence_number", "zone_id", "sensor_type", "val", "danger_level", "label_error")


def equipment_fault(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment readings flagged faulty outside their sensor's normal range."""
    return base.objects(spark, folder).where(category_is("EQUIPMENT")).select(
        "shard_id", "sequence_number", "zone_id", "equip_id", "sensor_type", "val", "faulty", "label_error")


def _wearable(spark: SparkSession, folder: str, heart_rate_rule: bool) -> DataFrame:
    return (base.messages(spark, folder, heart_rate_rule=heart_rate_rule)
            .where(F.col("is_object") & category_is("WEARABLE"))
            .select("shard_id", "sequence_number", "zone_id", "worker_id", "sensor_type", "val",
                    "danger_level", "label_error"))


def wearable_danger(spark: SparkSession, folder: str) -> DataFrame:
    """Wearable heart-rate readings labelled 0 or 2 with the heart-rate rule applied."""
    return _wearable(spark, folder, True)


def wearable_danger_as_shipped(spark: SparkSession, folder: str) -> DataFrame:
    """Wearable labelling of the original deployment, where the heart-rate rule never fires."""
    return _wearable(spark, folder, False)


def route_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Output topic of every message: its category verbatim, the unknown-category
    topic, or the error topic for text that is not one JSON object."""
    return base.messages(spark, folder).select(
        "shard_id", "sequence_number", F.col("raw_topic").alias("topic"))


def label_route_shard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every message labelled and routed, as the stream job publishes it."""
    return labelled_value(base.messages(spark, folder)).select(
        "shard_id", "sequence_number", "topic", F.col("out_value").alias("value"))


def archive_bucket_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment messages keyed by zone and equipment with their arrival hour
    and archive directory."""
    return base.equipment(base.messages(spark, folder)).select(
        "shard_id", "sequence_number", F.col("zone_key").alias("zone_id"),
        F.col("equip_key").alias("equip_id"), "window_start", "bucket_path")


def labelled_readings_frame(spark: SparkSession, folder: str) -> DataFrame:
    return base.objects(spark, folder).select(
        "shard_id", "sequence_number", "arrival_ts", "category", "sensor_type", "val", "zone_id",
        "equip_id", "event_ts", "time", "danger_level", "label_error", "faulty", "kst_date")
