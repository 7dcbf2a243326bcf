"""MQTT messages landed by a broker bridge, and subscription filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from ..functions.json_fields import decode_utf8
from ..functions.topics import filter_to_regex

MQTT_MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("payload", BinaryType()),
    StructField("arrival_ts", TimestampType()),
    StructField("qos", IntegerType()),
    StructField("packet_id", IntegerType()),
    StructField("retained", BooleanType()),
])

SUBSCRIPTION_SCHEMA = StructType([
    StructField("sub_id", LongType()),
    StructField("topic_filter", StringType()),
    StructField("consumer", StringType()),
    StructField("max_qos", IntegerType()),
    StructField("active", BooleanType()),
    StructField("created_ts", TimestampType()),
    StructField("note", StringType()),
])


def read_mqtt_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MQTT_MESSAGE_SCHEMA).parquet(path)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUBSCRIPTION_SCHEMA).parquet(path)


def subscribe(messages: DataFrame, topic_filter: str) -> DataFrame:
    """Messages whose topic matches one MQTT filter, with the payload decoded.

    A literal filter compiles to one regular expression, which the scan
    evaluates row by row without splitting topics.
    """
    matched = messages.where(F.col("topic").rlike(filter_to_regex(topic_filter)))
    return matched.withColumn("value", decode_utf8(F.col("payload")))
