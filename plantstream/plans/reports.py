"""Aggregate reports over labelled messages.

All of them are group-bys with partial (map-side) aggregation, so a hot
equipment key is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import hour_start, local_date, minute_start
from ..functions.rules import thresholds
from ..operators.messages import category_is, known_category, normalized_id
from ..operators.order_stats import exact_quantiles
from ..session import stored
from . import base


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def hourly_faults(e: DataFrame) -> DataFrame:
    """Readings, labelled readings, faults and errors per zone, equipment and hour."""
    return e.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                     "window_start").agg(
        F.count("*").alias("readings"),
        F.count("faulty").alias("labelled"),
        _count_if(F.col("faulty") == 1).alias("faults"),
        F.count("label_error").alias("errors"))


def hourly_equipment_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Which equipment reported faulty readings in each arrival hour."""
    return hourly_faults(base.equipment(base.messages(spark, folder)))


def daily_zone_danger(spark: SparkSession, folder: str) -> DataFrame:
    """Environment danger levels per Seoul date, zone and sensor type."""
    env = base.objects(spark, folder).where(category_is("ENVIRONMENT"))
    return env.groupBy("kst_date", normalized_id(F.col("zone_id")).alias("zone_id"),
                       F.lower("sensor_type").alias("sensor_type")).agg(
        _count_if(F.col("danger_level") == 0).alias("level0"),
        _count_if(F.col("danger_level") == 1).alias("level1"),
        _count_if(F.col("danger_level") == 2).alias("level2"),
        F.count("label_error").alias("errors"))


def topic_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and input bytes per published topic and arrival hour."""
    m = base.messages(spark, folder)
    return m.groupBy("topic", hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.count("*").alias("messages"), F.sum(F.octet_length("data")).cast("long").alias("input_bytes"))


def fault_rate_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fleet fault rate per equipment sensor type."""
    r = base.equipment_readings(base.messages(spark, folder))
    return r.groupBy("kst_date", F.col("sensor_lc").alias("sensor_type")).agg(
        F.count("*").alias("labelled"), _count_if(F.col("faulty") == 1).alias("faults")
    ).withColumn("fault_rate", F.col("faults") / F.col("labelled"))


def reading_stats_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation per equipment sensor and hour."""
    r = base.equipment_readings(base.messages(spark, folder))
    return r.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                     F.col("sensor_lc").alias("sensor_type"),
                     hour_start(F.col("event_ts")).alias("hour_start")).agg(
        F.count("*").alias("n"), F.min("val").alias("min_val"), F.max("val").alias("max_val"),
        F.avg("val").alias("mean_val"), F.stddev_samp("val").alias("stddev_val"))


def top_faulty_equipment_daily(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` equipment with the most faults per archive date, ties included."""
    h = hourly_faults(base.equipment(base.messages(spark, folder)))
    daily = (h.groupBy(local_date(F.col("window_start")).alias("archive_date"), "zone_id", "equip_id")
             .agg(F.sum("faults").alias("faults")).where(F.col("faults") > 0))
    w = Window.partitionBy("archive_date").orderBy(F.col("faults").desc())
    return daily.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def zone_equipment_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment seen per zone: first and last arrival, readings, sensor types."""
    e = base.equipment(base.messages(spark, folder))
    return e.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id")).agg(
        F.count("*").alias("readings"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.array_sort(F.collect_set(F.lower("sensor_type"))).alias("sensor_types"))


def worker_heart_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-rate readings and alarms per worker and hour."""
    w = base.objects(spark, folder).where(category_is("WEARABLE") & F.col("danger_level").isNotNull())
    return w.groupBy(F.coalesce("worker_id", F.lit("unknown")).alias("worker_id"),
                     hour_start(F.col("event_ts")).alias("hour_start")).agg(
        F.count("*").alias("readings"), _count_if(F.col("danger_level") == 2).alias("alerts"),
        F.min("val").alias("min_val"), F.max("val").alias("max_val"))


def worker_danger_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Workers present in a zone during an hour when its environment hit level 2.

    Both sides are aggregated to (zone, hour) before the join, so the join
    sees one row per worker-hour and one per zone-hour.
    """
    o = base.objects(spark, folder).withColumn("hour_start", hour_start(F.col("event_ts")))
    presence = (o.where(category_is("WEARABLE") & (F.length("worker_id") > 0) & (F.length("zone_id") > 0))
                .groupBy("worker_id", "zone_id", "hour_start").agg(F.count("*").alias("worker_messages")))
    danger = (o.where(category_is("ENVIRONMENT") & (F.col("danger_level") == 2))
              .groupBy("zone_id", "hour_start").agg(F.count("*").alias("level2_readings")))
    return presence.join(danger, on=["zone_id", "hour_start"]).select(
        "worker_id", "zone_id", "hour_start", "worker_messages", "level2_readings")


def _lag_ms() -> F.Column:
    """Arrival minus payload time; beyond the range of a long, its nearest end."""
    utc = F.col("utc_ms")
    end = F.when(utc < 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-(1 << 63)))
    return F.when(utc.isNotNull(), F.coalesce(F.try_subtract(F.unix_millis("arrival_ts"), utc), end))


def equipment_clock_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment, min, exact lower median and max of arrival minus payload time."""
    e = stored(base.equipment(base.messages(spark, folder))
               .where(F.col("utc_ms").isNotNull() & (F.col("utc_ms") != 0))
               .select(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                       _lag_ms().alias("lag_ms")), "equipment_clock_lag")
    agg = e.groupBy("zone_id", "equip_id").agg(
        F.count("*").alias("timed"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), _count_if(F.col("lag_ms") < 0).alias("ahead"))
    med = exact_quantiles(e, ["zone_id", "equip_id"], "lag_ms", {"median_lag_ms": 0.5})
    return agg.join(med.drop("n"), on=["zone_id", "equip_id"]).select(
        "zone_id", "equip_id", "timed", "min_lag_ms", F.col("median_lag_ms").cast("long"),
        "max_lag_ms", "ahead")


def defect_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per Seoul arrival date by their first defect."""
    m = base.messages(spark, folder)
    defect = (F.when(~F.col("is_object"), "not_object")
              .when(~known_category(), "unknown_category")
              .when(F.col("label_error").isNotNull(), F.col("label_error"))
              .when(~F.col("has_utc"), "no_time")
              .when(~F.col("utc_usable"), "bad_time")
              .otherwise("ok"))
    return m.groupBy(local_date(F.col("arrival_ts")).alias("kst_date"), defect.alias("defect")).agg(
        F.count("*").alias("records"))


def unknown_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Category values outside the three known ones, with counts and first/last arrival."""
    o = base.objects(spark, folder).where(~known_category())
    return o.groupBy("category").agg(F.count("*").alias("records"),
                                     F.min("arrival_ts").alias("first_arrival"),
                                     F.max("arrival_ts").alias("last_arrival"))


def timestamp_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload time is absent, unusable, out of range, ahead or an hour late."""
    o = base.objects(spark, folder).withColumn("lag_ms", _lag_ms())
    in_range = F.col("utc_ms").between(-62135596800000, 253402300799999)
    kind = (F.when(~F.col("has_utc"), "absent")
            .when(~F.col("utc_usable"), "unusable")
            .when(~in_range, "out_of_range")
            .when(F.col("lag_ms") < 0, "ahead")
            .when(F.col("lag_ms") > 3600000, "late"))
    return o.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "shard_id", "sequence_number", "arrival_ts", "utc_ms", "lag_ms", "kind")


def late_arrival_report(spark: SparkSession, folder: str, disorder_ms: int = 5000) -> DataFrame:
    """Per shard and arrival hour: how many payload times lag beyond the allowed disorder."""
    o = base.objects(spark, folder).withColumn("lag_ms", _lag_ms())
    timed = F.col("utc_ms").isNotNull() & (F.col("utc_ms") != 0)
    return o.groupBy("shard_id", hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.count("*").alias("records"), _count_if(timed).alias("timed"),
        _count_if(timed & (F.col("lag_ms") > disorder_ms)).alias("late"),
        _count_if(timed & (F.col("lag_ms") < 0)).alias("ahead"),
        F.max(F.when(timed, F.col("lag_ms"))).alias("max_lag_ms"))


def shard_throughput(spark: SparkSession, folder: str, poll_cap: int = 500) -> DataFrame:
    """Per shard and minute: records, bytes and the busiest three-second slot."""
    r = base.shard_records(spark, folder)
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 3) * 3)
    slots = r.groupBy("shard_id", slot.alias("slot")).agg(
        F.count("*").alias("n"), F.sum(F.octet_length("data")).alias("b"))
    # A 3-second slot starting at second 57, 58 or 59 still starts within that minute.
    return slots.groupBy("shard_id", minute_start(F.col("slot")).alias("minute_start")).agg(
        F.sum("n").alias("records"), F.max("n").alias("peak_slot_records"),
        F.sum("b").cast("long").alias("bytes")
    ).withColumn("over_cap", F.col("peak_slot_records") > poll_cap).select(
        "shard_id", "minute_start", "records", "peak_slot_records", "over_cap", "bytes")


# Reference SQL of key_skew_report over a table named shard_records.
KEY_SKEW_REPORT_SQL = """
WITH k AS (
  SELECT partition_key, count(*) AS records, count(DISTINCT shard_id) AS shards
  FROM shard_records GROUP BY partition_key
)
SELECT partition_key, records,
       records / (SELECT count(*) FROM shard_records) AS share,
       CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS rank,
       shards
FROM k
"""


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records, share, rank and shard spread per producer key."""
    r = base.shard_records(spark, folder)
    per_key = r.groupBy("partition_key").agg(F.count("*").alias("records"),
                                             F.countDistinct("shard_id").alias("shards"))
    total = r.count()
    # The rank of a key is 1 + the number of keys with more records: computed
    # from the distribution of record counts, which has far fewer rows than keys.
    counts = per_key.groupBy("records").agg(F.count("*").alias("_keys"))
    w = Window.orderBy(F.col("records").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("records", (F.coalesce(F.sum("_keys").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return per_key.join(ranks, on="records").select(
        "partition_key", "records", (F.col("records") / F.lit(float(total))).alias("share"), "rank", "shards")


def threshold_boundary_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings exactly on a rule threshold, with the label they get."""
    t = spark.createDataFrame(thresholds(), "category string, sensor_type string, threshold double")
    o = (base.objects(spark, folder).where(known_category() & F.col("label_error").isNull())
         .select(F.upper("category").alias("category"), F.lower("sensor_type").alias("sensor_type"),
                 F.col("val").alias("threshold"),
                 F.coalesce("danger_level", "faulty").alias("label")))
    hits = o.join(F.broadcast(t), on=["category", "sensor_type", "threshold"])
    return hits.groupBy("category", "sensor_type", "threshold").agg(
        F.count("*").alias("records"), F.min("label").cast("int").alias("label"))


def gateway_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway and Seoul day: messages, label errors and signal strength."""
    from ..functions import json_fields as J
    o = base.objects(spark, folder)
    gw = J.field(F.col("doc"), "gw")
    gid = F.when(F.schema_of_variant(gw).startswith("OBJECT"),
                 J.as_string(F.try_variant_get(gw, "$['id']", "variant")))
    rssi = F.when(F.schema_of_variant(gw).startswith("OBJECT"),
                  J.as_double(F.try_variant_get(gw, "$['rssi']", "variant")))
    o = o.select(gid.alias("gateway"), local_date(F.col("arrival_ts")).alias("kst_date"),
                 rssi.alias("rssi"), "label_error")
    return o.groupBy("gateway", "kst_date").agg(
        F.count("*").alias("messages"), F.count("label_error").alias("label_errors"),
        F.min("rssi").alias("min_rssi"), F.max("rssi").alias("max_rssi"), F.avg("rssi").alias("mean_rssi"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level fields and JSON types appear, with first and last arrival."""
    from ..functions import json_fields as J
    o = base.objects(spark, folder)
    fields = F.explode(F.map_entries(F.col("doc").try_cast("map<string,variant>")))
    e = o.select("arrival_ts", fields.alias("kv"))
    e = e.select("arrival_ts", F.col("kv.key").alias("field"), J.json_type(F.col("kv.value")).alias("json_type"))
    return e.groupBy("field", "json_type").agg(
        F.count("*").alias("messages"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))


def zone_alert_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per zone and Seoul day with any environment sensor at level 2."""
    o = base.objects(spark, folder).where(category_is("ENVIRONMENT") & (F.col("danger_level") == 2))
    return o.groupBy(normalized_id(F.col("zone_id")).alias("zone_id"), "kst_date").agg(
        F.countDistinct(minute_start(F.col("event_ts"))).alias("alert_minutes"),
        F.count("*").alias("readings"),
        F.array_sort(F.collect_set(F.lower("sensor_type"))).alias("sensors"))


def sliding_window_faults(spark: SparkSession, folder: str, length: str = "10 minutes",
                          slide: str = "5 minutes") -> DataFrame:
    """Labelled readings and faults per equipment in sliding event-time windows."""
    r = base.equipment_readings(base.messages(spark, folder))
    return r.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                     F.window("event_ts", length, slide).alias("w")).agg(
        F.count("*").alias("labelled"), _count_if(F.col("faulty") == 1).alias("faults")
    ).select("zone_id", "equip_id", F.col("w.start").alias("window_start"), "labelled", "faults")


def silent_equipment(spark: SparkSession, folder: str, quiet_hours: float = 6.0) -> DataFrame:
    """Equipment whose last message is long before the newest arrival in the input."""
    r = base.shard_records(spark, folder)
    # The newest arrival is one scalar; it is read once and inlined as a literal.
    end_us = r.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
    e = base.equipment(base.messages(spark, folder))
    last = e.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id")).agg(
        F.max("arrival_ts").alias("last_arrival"), F.count("*").alias("readings"))
    gap_us = F.lit(end_us).cast("long") - F.unix_micros(F.col("last_arrival"))
    return (last
            .where(gap_us > F.lit(int(quiet_hours * 3600 * 1_000_000)))
            .select("zone_id", "equip_id", "last_arrival",
                    F.floor(gap_us / F.lit(3600 * 1_000_000)).cast("long").alias("silent_hours"),
                    "readings"))


def latest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The last valid reading of every equipment sensor, by event time then arrival."""
    r = base.equipment_readings(base.messages(spark, folder))
    last = F.max(F.struct("event_ts", "arrival_ts", "shard_id", "sequence_number", "val", "faulty"))
    return r.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                     F.col("sensor_lc").alias("sensor_type")).agg(last.alias("l")).select(
        "zone_id", "equip_id", "sensor_type", "l.event_ts", "l.val", "l.faulty", "l.shard_id",
        "l.sequence_number")
