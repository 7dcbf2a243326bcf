"""Readings seen against others: the conditions around a fault, gap-free hours, and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import hour_start
from ..functions.rules import DEFAULT_RULES, ENVIRONMENT_LEVELS, EQUIPMENT_NORMAL_RANGES, Rules
from ..operators.messages import category_is
from ..session import stored
from . import base

RECORD = ["shard_id", "sequence_number"]


def latest_before(events: DataFrame, readings: DataFrame, key: str, kinds: list[str], max_age_seconds: int) -> DataFrame:
    """For every event and kind, the latest reading of the same key that is not after it and not too old.

    ``events`` and ``readings`` have the columns ``key``, event_ts, arrival_ts
    and those in ``RECORD``; readings also have kind and val.  Adds one column
    for each kind, null where there is no such reading.

    A key's history is cut into stretches as long as the allowed age, and each
    reading also visits the next stretch.  An event then finds all it needs in
    its own, and a busy key is spread over as many tasks as it has stretches.
    """
    span = max(1, max_age_seconds) * 1_000_000
    us = F.unix_micros("event_ts")
    stretch = F.floor(us / F.lit(span))
    asked = events.withColumns({"stretch": stretch, "asks": F.lit(1)})
    told = readings.select(key, "event_ts", "arrival_ts", *RECORD, "kind", "val", F.lit(0).alias("asks"),
                           F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    told = told.select(key, "event_ts", "arrival_ts", *RECORD, "stretch", "asks",
                       *[F.when(F.col("kind") == k, F.struct(us.alias("at"), "val")).alias(f"_{k}") for k in kinds])
    so_far = (Window.partitionBy(key, "stretch").orderBy("event_ts", "asks", "arrival_ts", *RECORD)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = asked.unionByName(told, allowMissingColumns=True)
    both = both.select("*", *[F.last(f"_{k}", ignorenulls=True).over(so_far).alias(f"_last_{k}") for k in kinds])
    fresh = lambda k: F.when(us - F.col(f"_last_{k}.at") <= F.lit(max_age_seconds * 1_000_000), F.col(f"_last_{k}.val"))
    return both.where("asks = 1").select(*events.columns, *[fresh(k).alias(k) for k in kinds])


def fault_context(spark: SparkSession, folder: str, max_age_seconds: int = 3600) -> DataFrame:
    """Every faulty equipment reading with the latest ambient conditions in its zone."""
    m = base.objects(spark, folder)
    common = [*RECORD, "zone_id", "event_ts", "arrival_ts"]
    faults = m.where(category_is("EQUIPMENT") & (F.col("faulty") == 1)).select(*common, "equip_id", "sensor_type", "val").dropDuplicates(RECORD)
    ambient = m.where(category_is("ENVIRONMENT") & F.col("label_error").isNull() & (F.length("zone_id") > 0))
    ambient = ambient.select(*common, F.lower("sensor_type").alias("kind"), "val").dropDuplicates(RECORD)
    kinds = list(ENVIRONMENT_LEVELS)
    found = latest_before(faults, ambient.where(F.col("kind").isin(kinds)), "zone_id", kinds, max_age_seconds)
    return found.select(*RECORD, "zone_id", "equip_id", "sensor_type", "val", "event_ts", *[F.col(k).alias(f"env_{k}") for k in kinds])


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled equipment reading once, by its archive key."""
    return base.equipment_readings(base.messages(spark, folder)).select(
        *RECORD, "arrival_ts", F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
        F.col("sensor_lc").alias("sensor_type"), "val").dropDuplicates(RECORD)


def equipment_hour_grid(spark: SparkSession, folder: str, max_carry_hours: float = 6.0) -> DataFrame:
    """One row for every hour of an equipment's life, with each sensor's last value carried over short silences.

    Readings are first reduced to one row per hour, so carrying values forward
    only sorts an equipment's hours."""
    keys, kinds = ["zone_id", "equip_id"], list(EQUIPMENT_NORMAL_RANGES)
    order = F.struct("arrival_ts", *RECORD, "val")
    hours = _readings(spark, folder).groupBy(*keys, hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.count("*").alias("readings"), *[F.max(F.when(F.col("sensor_type") == k, order)).alias(f"_{k}") for k in kinds])
    following = F.lead("hour_start").over(Window.partitionBy(*keys).orderBy("hour_start"))
    hour = F.expr("interval 1 hour")
    # Each hour also stands for the silent ones up to the next that has readings.
    filled = hours.withColumn("until", F.coalesce(following - hour, "hour_start")).select(
        *keys, F.explode(F.sequence("hour_start", "until", hour)).alias("hour"), "hour_start", "readings", *[f"_{k}" for k in kinds])
    so_far = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end, carry = F.unix_micros(F.col("hour") + hour), F.lit(int(max_carry_hours * 3_600_000_000))

    def carried(kind: str) -> F.Column:
        last = F.last(f"_{kind}", ignorenulls=True).over(so_far)
        return F.when(end - F.unix_micros(last["arrival_ts"]) <= carry, last["val"]).alias(kind)

    return filled.select(*keys, F.col("hour").alias("hour_start"),
                         F.when(F.col("hour") == F.col("hour_start"), F.col("readings")).otherwise(0).cast("long").alias("readings"),
                         *[carried(k) for k in kinds])


def sensor_drift(spark: SparkSession, folder: str, horizon_days: float = 90.0, min_readings: int = 10,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trend of each equipment sensor, and days until it leaves its normal range.

    Lines are fitted with Spark's regression aggregates, which merge centred
    sums, so all sensors take one pass and a busy one is summed in many tasks."""
    newest = base.shard_records(spark, folder).agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or 0
    days = (F.unix_micros("arrival_ts") - F.lit(newest)) / F.lit(86_400_000_000.0)
    keys = ["zone_id", "equip_id", "sensor_type"]
    fitted = _readings(spark, folder).where(F.abs("val") <= 1e15).withColumn("days", days).groupBy(*keys).agg(
        F.count("*").alias("readings"), F.regr_slope("val", "days").alias("slope"), F.regr_intercept("val", "days").alias("now"),
        F.min("val").alias("least"), F.max("val").alias("most"), (F.min("days") < F.max("days")).alias("moves"))
    fits, flat = (F.col("readings") >= min_readings) & F.col("moves"), F.col("least") == F.col("most")
    fitted = fitted.withColumns({"slope_per_day": F.when(fits, F.when(flat, 0.0).otherwise(F.col("slope"))),
                                 "level": F.when(fits, F.when(flat, F.col("least")).otherwise(F.col("now")))})
    bound = lambda i: F.element_at(F.create_map(*[F.lit(x) for k, v in rules.equipment.items() for x in (k, float(v[i]))]), F.col("sensor_type"))
    slope, level = F.col("slope_per_day"), F.col("level")
    left = F.when(slope > 0, (bound(1) - level) / slope).when(slope < 0, (bound(0) - level) / slope)
    days_left = F.when((level <= bound(0)) | (level >= bound(1)), 0.0).when(left <= horizon_days, left)
    return fitted.select(*keys, "readings", "slope_per_day", "level", days_left.alias("days_to_fault"))


def co_failing_equipment(spark: SparkSession, folder: str, slot_minutes: int = 10) -> DataFrame:
    """Pairs of a zone's equipment, with how much oftener than by chance both fail in the same time slot.

    Readings are first reduced to one row per equipment and slot.  Equipment
    then meets within a slot of its zone, so a busy zone is spread over as many
    tasks as it has slots, and pairs are counted before they are shuffled."""
    m = base.objects(spark, folder).where(
        category_is("EQUIPMENT") & F.col("faulty").isNotNull() & (F.length("zone_id") > 0) & (F.length("equip_id") > 0))
    slot = F.floor(F.unix_micros("arrival_ts") / F.lit(slot_minutes * 60_000_000)).alias("slot")
    active = stored(m.groupBy("zone_id", "equip_id", slot).agg(F.max("faulty").cast("long").alias("fails")), "equipment_slots")
    side = lambda x: active.select("zone_id", "slot", F.col("equip_id").alias(f"equip_{x}"), F.col("fails").alias(x))
    both = side("a").join(side("b"), ["zone_id", "slot"]).where("equip_a < equip_b")
    counted = both.groupBy("zone_id", "equip_a", "equip_b").agg(
        F.count("*").alias("common"), F.sum("a").alias("fails_a"), F.sum("b").alias("fails_b"), F.sum(F.col("a") * F.col("b")).alias("together"))
    chance = F.col("fails_a") * F.col("fails_b")
    return counted.withColumn("lift", F.when(chance > 0, F.col("together") * F.col("common") / chance))
