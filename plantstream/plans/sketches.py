"""Approximate and sampled summaries with mergeable, bounded-memory state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import local_date
from ..operators.frequent import frequent_values
from ..operators.messages import known_category
from ..session import job_dir
from . import base


def approx_distinct_equipment(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Distinct equipment per zone and Seoul day from HLL sketches.

    The sketches are stored under the shared folder, so that days merge into
    weeks with ``hll_union_agg`` without the raw rows."""
    e = base.equipment(base.messages(spark, folder))
    daily = e.groupBy(F.col("zone_key").alias("zone_id"), local_date(F.col("arrival_ts")).alias("kst_date")).agg(
        F.count("*").alias("exact_rows"), F.hll_sketch_agg("equip_key", lg_k).alias("sketch"))
    out = f"{job_dir(spark, 'equipment_sketches')}/sketches"
    daily.write.parquet(out)
    return spark.read.schema(daily.schema).parquet(out).select("zone_id", "kst_date", "exact_rows",
                        F.hll_sketch_estimate("sketch").cast("double").alias("approx_equipment"))


def approx_reading_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of valid readings per sensor type and day."""
    r = base.equipment_readings(base.messages(spark, folder))
    q = F.percentile_approx("val", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return r.groupBy("kst_date", F.col("sensor_lc").alias("sensor_type")).agg(
        F.count("*").alias("n"), q.alias("q")).select(
        "kst_date", "sensor_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def heavy_hitter_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Producer keys carrying at least ``share`` of all records, counted in bounded memory.

    Counts are too low by a twentieth of ``share`` of all records at most."""
    r = base.shard_records(spark, folder)
    total = r.count()
    counts = frequent_values(r, "partition_key", int(20 / share))
    return counts.where(F.col("estimate") >= F.lit(0.95 * share * total)).select(
        F.col("value").alias("partition_key"), F.col("estimate").cast("double").alias("est_records"),
        (F.col("estimate") / F.lit(float(max(total, 1)))).alias("est_share"))


def stratified_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of records per category stratum.

    Each (shard, sequence number) is kept when a seeded hash of the pair falls
    below ``fraction``: copies stay together and reruns agree, with no
    coordination between tasks."""
    m = base.messages(spark, folder)
    u = (F.pmod(F.xxhash64(F.lit(seed), "shard_id", "sequence_number"), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    stratum = F.when(known_category(), F.upper("category")).otherwise(F.lit("OTHER"))
    return (m.where(u < F.lit(fraction))
            .select("shard_id", "sequence_number", stratum.alias("stratum"), "value")
            .dropDuplicates(["shard_id", "sequence_number"]))
