"""Jobs over MQTT messages landed by the broker bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.topics import filter_is_valid
from ..operators.messages import label_messages, labelled_value
from ..sources.mqtt import subscribe
from . import base


def mqtt_topic_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts and payload bytes rolled up the topic hierarchy.

    Messages are first reduced to one row per distinct topic, so the prefix
    expansion runs over topics, not messages."""
    m = base.mqtt_messages(spark, folder)
    per_topic = m.groupBy("topic").agg(F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("b"))
    levels = F.split("topic", "/", -1)
    exploded = per_topic.select(
        "n", "b", F.posexplode(levels).alias("i", "_lv"), levels.alias("levels"))
    prefixed = exploded.select(
        F.array_join(F.slice("levels", 1, F.col("i") + 1), "/").alias("prefix"),
        (F.col("i") + 1).cast("int").alias("depth"), "n", "b")
    return prefixed.groupBy("prefix", "depth").agg(
        F.sum("n").cast("long").alias("messages"), F.sum("b").cast("long").alias("payload_bytes"))


def mqtt_duplicate_deliveries(spark: SparkSession, folder: str, window_seconds: int = 30) -> DataFrame:
    """QoS 1/2 messages landed again within ``window_seconds`` of the previous
    delivery with the same topic, packet id and payload."""
    m = base.mqtt_messages(spark, folder).where(F.col("qos") > 0)
    m = m.withColumn("_h", F.sha2("payload", 256))
    w = Window.partitionBy("topic", "packet_id", "_h").orderBy("arrival_ts")
    m = m.withColumn("prior_arrival", F.lag("arrival_ts").over(w))
    gap = F.unix_micros("arrival_ts") - F.unix_micros("prior_arrival")
    return m.where(gap <= F.lit(window_seconds * 1_000_000)).select(
        "topic", "packet_id", "arrival_ts", "prior_arrival")


def mqtt_topic_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose topic names another zone, equipment, device or sensor than the payload."""
    m = base.mqtt_messages(spark, folder)
    lv = F.split("topic", "/", -1)
    n = F.size(lv)
    no_empty = ~F.exists(lv, lambda x: x == "")
    first = F.element_at(lv, 1)
    kind = (F.when(no_empty & (first == "sensor") & (n == 3), "zone_sensor")
            .when(no_empty & (first == "sensor") & (n == 4), "zone_equip_sensor")
            .when(no_empty & (first == "wearable") & (n == 4), "zone_device_sensor"))
    d = m.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    d = d.withColumn("value", J.decode_utf8(F.col("payload")))
    d = J.with_object(d, F.col("value")).where(F.col("doc").isNotNull())
    doc = F.col("doc")
    zone = J.as_text(J.field(doc, "zoneId"))
    equip = J.as_text(J.field(doc, "equipId"))
    device = J.as_text(J.field(doc, "deviceId"))
    sensor = J.as_string(J.field(doc, "sensorType"))

    def differs(topic_part, payload_field):
        return F.coalesce(topic_part != payload_field, F.lit(True))
    k = F.col("_kind")
    t2, t3, t4 = F.element_at(lv, 2), F.element_at(lv, 3), F.element_at(lv, 4)
    parts = F.array(
        F.when(differs(t2, zone), F.lit("zone")),
        F.when((k == "zone_equip_sensor") & differs(t3, equip), F.lit("equip")),
        F.when((k == "zone_device_sensor") & differs(t3, device), F.lit("device")),
        F.when(differs(F.when(k == "zone_sensor", t3).otherwise(t4), sensor), F.lit("sensor")))
    mismatch = F.filter(parts, lambda x: x.isNotNull())
    return d.select("topic", "arrival_ts", "packet_id", mismatch.alias("mismatch")).where(F.size("mismatch") > 0)


def _shapes(subs: DataFrame) -> DataFrame:
    """Distinct wildcard layouts of valid filters: length, '#' at end, '+' positions."""
    lv = F.split("topic_filter", "/", -1)
    return subs.where(filter_is_valid(F.col("topic_filter"))).select(
        F.size(lv).alias("n"), (F.element_at(lv, -1) == "#").alias("hash"),
        F.filter(F.sequence(F.lit(1), F.size(lv)), lambda i: F.element_at(lv, i) == "+").alias("plus"),
    ).distinct()


def match_topics(topics: DataFrame, subs: DataFrame) -> DataFrame:
    """Pairs (topic row, subscription) where the topic matches the filter.

    Instead of comparing every topic with every filter, each topic is
    rewritten once per distinct filter layout (how many levels, which are '+',
    whether it ends in '#') into the filter text that layout would need; an
    equi-join on that text finds the subscriptions.  The layouts come from the
    subscription table and their count is checked before they are inlined.
    """
    shapes = _shapes(subs).collect()
    if len(shapes) > 10000:
        raise ValueError(f"{len(shapes)} distinct filter layouts; expected a subscription table, not data")
    lv = F.split("topic", "/", -1)
    nt = F.size(lv)
    keys = []
    for s in shapes:
        n, has_hash, plus = s["n"], s["hash"], set(s["plus"])
        literal = n - 1 if has_hash else n
        parts = [F.lit("+") if i in plus else F.element_at(lv, i) for i in range(1, literal + 1)]
        if has_hash:
            parts.append(F.lit("#"))
            fits = nt >= F.lit(literal)
        else:
            fits = nt == F.lit(literal)
        wildcard_first = (1 in plus) or (has_hash and literal == 0)
        ok = fits & ~(F.lit(wildcard_first) & F.col("topic").startswith("$"))
        keys.append(F.when(ok, F.concat_ws("/", *parts)))
    if not keys:
        keys = [F.lit(None).cast("string")]
    t = topics.select("*", F.explode(F.array_distinct(F.filter(F.array(*keys), lambda x: x.isNotNull()))).alias("_key"))
    valid = subs.where(filter_is_valid(F.col("topic_filter")))
    return t.join(valid, t["_key"] == valid["topic_filter"]).drop("_key")


def subscription_topic_match(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per active subscription: matched messages, first and last arrival."""
    subs = base.subscriptions(spark, folder).where("active")
    m = base.mqtt_messages(spark, folder)
    per_topic = m.groupBy("topic").agg(F.count("*").alias("n"), F.min("arrival_ts").alias("first"),
                                       F.max("arrival_ts").alias("last"))
    hits = match_topics(per_topic, subs.select("sub_id", "topic_filter"))
    per_sub = hits.groupBy("sub_id").agg(F.sum("n").alias("matched"), F.min("first").alias("first_arrival"),
                                         F.max("last").alias("last_arrival"))
    return subs.join(per_sub, on="sub_id", how="left").select(
        "sub_id", "topic_filter", "consumer", filter_is_valid(F.col("topic_filter")).alias("valid"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), "first_arrival", "last_arrival")


def labelled_mqtt(messages: DataFrame, topic_filter: str = "sensor/#") -> DataFrame:
    """Landed messages matching ``topic_filter`` through the same labelling as the shard stream."""
    sub = subscribe(messages, topic_filter).withColumnRenamed("topic", "source_topic")
    return labelled_value(label_messages(sub))


def label_route_mqtt(spark: SparkSession, folder: str, topic_filter: str = "sensor/#") -> DataFrame:
    """The broker path: matching landed messages labelled and routed."""
    d = labelled_mqtt(base.mqtt_messages(spark, folder), topic_filter)
    return d.select("arrival_ts", "source_topic", "packet_id", F.col("topic").alias("out_topic"),
                    F.col("out_value").alias("value"))


def union_stream_sources(spark: SparkSession, folder: str, topic_filter: str = "sensor/#") -> DataFrame:
    """Shard records and matching MQTT messages as one labelled, routed stream."""
    from ..sources.records import decode_records
    shard = base.shard_records(spark, folder).select(
        F.lit("shard").alias("source"), "arrival_ts", "data")
    mq = subscribe(base.mqtt_messages(spark, folder), topic_filter).select(
        F.lit("mqtt").alias("source"), "arrival_ts", F.col("payload").alias("data"))
    both = decode_records(shard.unionByName(mq))
    out = labelled_value(label_messages(both))
    return out.select("source", "arrival_ts", "topic", F.col("out_value").alias("value"))
