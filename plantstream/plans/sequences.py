"""Jobs over ordered per-key histories: gaps, transitions, runs, episodes,
rolling means and merged status tables.

Histories are split into daily buckets per key (see
:mod:`plantstream.operators.sequences`), so a very hot equipment key is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import local_date
from ..operators.messages import category_is, normalized_id
from ..operators.sequences import running_sum, with_previous
from . import base

ORDER = ["event_ts", "arrival_ts", "shard_id", "sequence_number"]


def _day(c: str) -> F.Column:
    return F.date_trunc("day", F.col(c))


def _once(df: DataFrame) -> DataFrame:
    """Each (shard_id, sequence_number) once: redelivered copies are identical."""
    return df.dropDuplicates(["shard_id", "sequence_number"])


def coverage_gaps_from(e: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    t = (_once(e).select(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                         "arrival_ts").distinct())
    t = with_previous(t, ["zone_id", "equip_id"], ["arrival_ts"], ["arrival_ts"], _day("arrival_ts"))
    gap_us = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts")
    return t.where(gap_us > F.lit(min_gap_seconds * 1_000_000)).select(
        "zone_id", "equip_id", F.col("prev_arrival_ts").alias("gap_start"),
        F.col("arrival_ts").alias("gap_end"), F.floor(gap_us / 1_000_000).cast("long").alias("gap_seconds"))


def coverage_gaps(spark: SparkSession, folder: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which an equipment sent nothing."""
    return coverage_gaps_from(base.equipment(base.messages(spark, folder)), min_gap_seconds)


def danger_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose environment danger level differs from the previous reading
    of the same zone and sensor."""
    env = _once(base.objects(spark, folder).where(category_is("ENVIRONMENT") & F.col("danger_level").isNotNull()))
    env = env.select(normalized_id(F.col("zone_id")).alias("zone_id"),
                     F.lower("sensor_type").alias("sensor_type"), *ORDER, "danger_level")
    t = with_previous(env, ["zone_id", "sensor_type"], ORDER, ["danger_level"], _day("event_ts"))
    return t.where(F.col("prev_danger_level") != F.col("danger_level")).select(
        "zone_id", "sensor_type", "event_ts", "shard_id", "sequence_number",
        F.col("prev_danger_level").cast("int").alias("from_level"),
        F.col("danger_level").cast("int").alias("to_level"))


def fault_streaks(spark: SparkSession, folder: str, min_run: int = 3) -> DataFrame:
    """Runs of at least ``min_run`` consecutive faulty readings per equipment sensor."""
    keys = ["zone_id", "equip_id", "sensor_type"]
    r = _once(base.equipment_readings(base.messages(spark, folder))).select(
        F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
        F.col("sensor_lc").alias("sensor_type"), *ORDER, "faulty")
    r = with_previous(r, keys, ORDER, ["faulty"], _day("event_ts"))
    starts = (F.col("faulty") == 1) & F.coalesce(F.col("prev_faulty") != 1, F.lit(True))
    r = r.withColumn("_start", starts.cast("long"))
    r = running_sum(r, keys, ORDER, "_start", _day("event_ts"), "run_id")
    runs = r.where(F.col("faulty") == 1).groupBy(*keys, "run_id").agg(
        F.min(F.struct(*ORDER)).alias("first"), F.max(F.struct(*ORDER)).alias("last"),
        F.count("*").alias("readings"))
    return runs.where(F.col("readings") >= min_run).select(
        *keys, F.col("first.event_ts").alias("start_ts"), F.col("last.event_ts").alias("end_ts"), "readings")


def fault_episodes_from(faults: DataFrame, gap_seconds: int = 600) -> DataFrame:
    keys = ["zone_id", "equip_id"]
    f = with_previous(faults, keys, ORDER, ["event_ts"], _day("event_ts"))
    gap_us = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")
    f = f.withColumn("_new", F.coalesce(gap_us > F.lit(gap_seconds * 1_000_000), F.lit(True)).cast("long"))
    f = running_sum(f, keys, ORDER, "_new", _day("event_ts"), "episode")
    return f.groupBy(*keys, "episode").agg(
        F.min("event_ts").alias("episode_start"), F.max("event_ts").alias("episode_end"),
        F.count("*").alias("faults"),
        F.array_sort(F.collect_set("sensor_type")).alias("sensor_types")
    ).drop("episode")


def fault_episodes(spark: SparkSession, folder: str, gap_seconds: int = 600) -> DataFrame:
    """Faulty readings per equipment grouped into episodes split by quiet gaps."""
    f = _once(base.equipment_readings(base.messages(spark, folder)).where(F.col("faulty") == 1)).select(
        F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
        F.col("sensor_lc").alias("sensor_type"), *ORDER)
    return fault_episodes_from(f, gap_seconds)


def rolling_mean_readings(spark: SparkSession, folder: str, minutes: int = 15) -> DataFrame:
    """Each valid equipment reading with the count and mean of its sensor's readings
    in the trailing ``minutes`` (``(t - minutes, t]``).

    Readings are bucketed by (key, hour); every reading also visits the next
    hour's bucket when it lies within ``minutes`` of that hour, so each bucket
    holds all the history its own readings need.
    """
    keys = ["zone_id", "equip_id", "sensor_type"]
    r = _once(base.equipment_readings(base.messages(spark, folder))).select(
        "shard_id", "sequence_number", F.col("zone_key").alias("zone_id"),
        F.col("equip_key").alias("equip_id"), F.col("sensor_lc").alias("sensor_type"), "event_ts", "val")
    us = F.unix_micros("event_ts")
    hour_us = 3600 * 1_000_000
    span = minutes * 60 * 1_000_000
    own = F.floor(us / hour_us)
    nxt = F.floor((us + F.lit(span)) / hour_us)
    r = r.withColumn("_us", us).withColumn(
        "_visit", F.array_distinct(F.array(F.struct(own.alias("b"), F.lit(True).alias("own")),
                                           F.struct(nxt.alias("b"), F.lit(False).alias("own")))))
    r = r.withColumn("_visit", F.filter("_visit", lambda x: x["own"] | (x["b"] != own)))
    v = r.select("*", F.explode("_visit").alias("_v")).drop("_visit")
    w = (Window.partitionBy(*keys, F.col("_v.b")).orderBy("_us")
         .rangeBetween(-(span - 1), 0))
    v = v.withColumn("n_15m", F.count("val").over(w)).withColumn("mean_15m", F.avg("val").over(w))
    return v.where(F.col("_v.own")).select(
        "shard_id", "sequence_number", *keys, "event_ts", "val", "n_15m", "mean_15m")
