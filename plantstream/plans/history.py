"""Jobs over everything an equipment, a worker or a producer has ever sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.clock import PLANT_TIME_ZONE, local_date
from ..functions.rules import DEFAULT_RULES, Rules, equipment_faulty
from ..operators.messages import category_is, labelled_value, normalized_id
from ..operators.order_stats import exact_quantiles
from ..operators.sequences import running_sum, with_previous
from ..session import stored
from . import base
from .archive import parsed_archive

RECORD = ["shard_id", "sequence_number"]
PROPOSED_RANGES = {"temp": (63.0, 79.0), "humid": (36.0, 64.0), "vibration": (0.8, 2.5), "pressure": (24.0, 48.0),
                   "active_power": (12000.0, 95000.0), "reactive_power": (9000.0, 50000.0), "rpm": (20.0, 100.0)}


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every equipment reading of archive and stream once, with how often each source has it.

    Rewritten files, redeliveries and the overlap of the two fall together;
    fault labels follow the current rules."""
    keys = ["msg_id", "zone_id", "equip_id", "sensor_type", "val", "time"]
    message_id = J.as_string(J.field(F.col("doc"), "msgId")).alias("msg_id")
    text = lambda key: normalized_id(J.as_text(J.field(F.col("doc"), key)))
    old = parsed_archive(base.archive_lines(spark, folder)).where("is_object and line != ''").select(
        message_id, text("zoneId").alias("zone_id"), text("equipId").alias("equip_id"),
        F.lower(J.as_string(J.field(F.col("doc"), "sensorType"))).alias("sensor_type"), J.as_double(J.field(F.col("doc"), "val")).alias("val"),
        J.as_string(J.field(F.col("doc"), "time")).alias("time"), F.lit(1).alias("archived"), F.lit(0).alias("streamed"))
    new = base.equipment(base.messages(spark, folder)).select(
        message_id, F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"), F.lower("sensor_type").alias("sensor_type"),
        "val", "time", F.lit(0).alias("archived"), F.lit(1).alias("streamed"))
    once = old.union(new).groupBy(*keys).agg(F.sum("archived").alias("archived"), F.sum("streamed").alias("streamed"))
    faulty = F.when(F.col("val").isNotNull(), equipment_faulty(F.col("sensor_type"), F.col("val")))
    return stored(once.select(*keys, faulty.alias("faulty"), "archived", "streamed"), "reading_history")


def weekly_fault_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly fault rate of each equipment and its change from the week before."""
    day = F.substring("time", 1, 10)
    date = F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}\z"), day.try_cast("date"))
    keys = ["zone_id", "equip_id", "week_start"]
    weeks = (reading_history(spark, folder).where("faulty is not null").withColumn("week_start", F.date_trunc("week", date).cast("date"))
             .where("week_start is not null").groupBy(*keys).agg(F.count("*").alias("labelled"), F.sum("faulty").cast("long").alias("faults")))
    weeks = stored(weeks.withColumn("fault_rate", F.col("faults") / F.col("labelled")), "fault_weeks")
    before = weeks.select("zone_id", "equip_id", F.date_add("week_start", 7).alias("week_start"), F.col("fault_rate").alias("prev_rate"))
    return weeks.join(before, keys, "left").withColumn("change", F.col("fault_rate") - F.col("prev_rate"))


def rule_change_backtest(spark: SparkSession, folder: str, proposed: dict[str, tuple[float, float]] = PROPOSED_RANGES,
                         current: Rules = DEFAULT_RULES) -> DataFrame:
    """Faults that each equipment sensor would gain and lose under ``proposed`` normal ranges."""
    kind = F.lower("sensor_type")
    r = base.with_bucket(base.objects(spark, folder).where(
        category_is("EQUIPMENT") & F.col("label_error").isNull() & kind.isin(*{*proposed, *current.equipment}))).dropDuplicates(RECORD)
    fault = lambda rules: F.coalesce(equipment_faulty(kind, F.col("val"), rules) == 1, F.lit(False))
    r = r.select(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"), kind.alias("sensor_type"),
                 fault(current).alias("now"), fault(Rules(equipment=proposed)).alias("new"))
    return r.groupBy("zone_id", "equip_id", "sensor_type").agg(
        F.count("*").alias("readings"), F.count_if("now").alias("faults_now"), F.count_if("new").alias("faults_new"),
        F.count_if(F.col("new") & ~F.col("now")).alias("gained"), F.count_if(F.col("now") & ~F.col("new")).alias("lost"))


def equipment_energy_daily(spark: SparkSession, folder: str, max_hold_hours: float = 6.0, zone: str = PLANT_TIME_ZONE) -> DataFrame:
    """Energy each equipment used per local day: a power reading holds until the next, but not for long."""
    keys, hold = ["zone_id", "equip_id"], F.lit(int(max_hold_hours * 3_600_000_000))
    newest = F.lit(base.shard_records(spark, folder).agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or 0)
    power = base.equipment_readings(base.messages(spark, folder)).where("sensor_lc = 'active_power' and abs(val) <= 1e15")
    power = stored(power.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"), "arrival_ts").agg(
        F.max(F.struct(*RECORD, "val"))["val"].alias("val")), "power_readings")
    # Every reading ends the time of the one before; a key's last one holds until the end.
    ended = with_previous(power, keys, ["arrival_ts"], ["arrival_ts", "val"], F.date_trunc("day", "arrival_ts")).where("prev_arrival_ts is not null")
    ended = ended.select(*keys, F.unix_micros("prev_arrival_ts").alias("start"), F.unix_micros("arrival_ts").alias("next"), F.col("prev_val").alias("val"))
    last = power.groupBy(*keys).agg(F.max(F.struct("arrival_ts", "val")).alias("l")).select(
        *keys, F.unix_micros("l.arrival_ts").alias("start"), newest.alias("next"), "l.val")
    held = ended.union(last).withColumn("end", F.least("next", F.col("start") + hold)).where(F.col("end") > F.col("start"))
    date = lambda us: local_date(F.timestamp_micros(us), zone)
    midnight = lambda d: F.unix_micros(F.to_utc_timestamp(d.cast("timestamp"), zone))
    days = held.withColumn("kst_date", F.explode(F.sequence(date(F.col("start")), date(F.col("end") - 1))))
    share = F.least(F.col("end"), midnight(F.date_add("kst_date", 1))) - F.greatest(F.col("start"), midnight(F.col("kst_date")))
    hours = share / F.lit(3_600_000_000.0)
    return days.groupBy(*keys, "kst_date").agg(F.sum(hours).alias("covered_hours"), F.sum(F.col("val") * hours / 1000).alias("kwh"))


def worker_zone_visits(spark: SparkSession, folder: str, max_gap_minutes: float = 30.0) -> DataFrame:
    """Where each worker was and when, from wearable messages."""
    order, day = ["event_ts", "arrival_ts", *RECORD], F.date_trunc("day", "event_ts")
    m = base.objects(spark, folder).where(category_is("WEARABLE") & (F.length("worker_id") > 0) & (F.length("zone_id") > 0))
    m = stored(m.select("worker_id", "zone_id", *order).dropDuplicates(RECORD), "worker_messages")
    m = with_previous(m, ["worker_id"], order, ["event_ts", "zone_id"], day)
    gap = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts") > F.lit(int(max_gap_minutes * 60_000_000))
    m = m.withColumn("starts", F.coalesce(gap | (F.col("prev_zone_id") != F.col("zone_id")), F.lit(True)).cast("long"))
    m = running_sum(m, ["worker_id"], order, "starts", day, "visit_no")
    visits = stored(m.groupBy("worker_id", "visit_no").agg(
        F.first("zone_id").alias("zone_id"), F.min("event_ts").alias("entered"), F.max("event_ts").alias("last_seen"), F.count("*").alias("messages")), "worker_visits")
    following = visits.select("worker_id", (F.col("visit_no") - 1).alias("visit_no"), F.col("zone_id").alias("next_zone"))
    return visits.join(following, ["worker_id", "visit_no"], "left")


def pseudonymize_wearables(spark: SparkSession, folder: str, secret: str = "demo") -> DataFrame:
    """Wearable messages with stable pseudonyms for workers and devices, stored as a table to share."""
    def pseudonym(key: str) -> Column:
        # Null where the field is null or absent, which leaves it as it is.
        name = J.as_text(J.field(F.col("doc"), key))
        return F.when(name == "", name).otherwise(F.sha2(F.concat(F.lit(f"{secret}:"), name).cast("binary"), 256))

    m = base.objects(spark, folder).where(category_is("WEARABLE"))
    hidden = {key: pseudonym(key).cast("variant") for key in ("workerId", "deviceId")}
    return stored(labelled_value(m, replace=hidden).select(*RECORD, pseudonym("workerId").alias("worker"), F.col("out_value").alias("value")),
                  "shared_wearables")


def repair_event_times(spark: SparkSession, folder: str, max_late_days: float = 7.0, max_ahead_seconds: float = 5.0) -> DataFrame:
    """A believable event time for every message: its own, its own read as seconds, or its producer's usual lag."""
    o = base.objects(spark, folder).select(*RECORD, "partition_key", "arrival_ts", "utc_ms")
    arrival, utc = F.unix_micros("arrival_ts"), F.col("utc_ms")
    early, late = arrival - F.lit(int(max_late_days * 86_400_000_000)), arrival + F.lit(int(max_ahead_seconds * 1_000_000))
    fits = lambda unit: F.coalesce(utc.between(F.ceil(early / unit), F.floor(late / unit)), F.lit(False))
    o = stored(o.withColumn("source", F.when(fits(1000), "payload").when(fits(1_000_000), "seconds").otherwise("estimated")), "event_times")
    own = o.where("source = 'payload'").dropDuplicates(RECORD).select("partition_key", (F.unix_millis("arrival_ts") - utc).alias("lag"))
    usual = exact_quantiles(own, ["partition_key"], "lag", {"usual": 0.5}).select("partition_key", "usual")
    guess = F.timestamp_micros(arrival - F.coalesce("usual", F.lit(0)).cast("long") * 1000)
    time = (F.when(F.col("source") == "payload", F.timestamp_millis(F.when(F.col("source") == "payload", utc)))
            .when(F.col("source") == "seconds", F.timestamp_seconds(F.when(F.col("source") == "seconds", utc))).otherwise(guess))
    return o.join(usual, "partition_key", "left").select(*RECORD, "arrival_ts", time.alias("event_ts"), "source")
