"""Archive jobs: write the hourly equipment archive, read it back, audit,
replay and compact it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import json_fields as J
from ..functions.clock import local_date
from ..functions.rules import equipment_faulty
from ..functions.topics import UNKNOWN_CATEGORY_TOPIC, legal_topic
from ..operators.messages import label_readings, labelled_value, relabelled_value, validate_readings
from ..operators.sequences import running_sum
from ..session import job_dir, stored
from ..sinks.archive import DEFAULT_CAP_BYTES, new_staging, publish_files, read_archive_files, read_hourly_archive
from ..sinks.archive import with_line_numbers, write_files, write_hourly_archive
from ..sources.archive import split_dir
from . import base

ARRIVAL_ORDER = ["arrival_ts", "shard_id", "sequence_number"]


# ---------------------------------------------------------------- writing

def archive_texts(messages: DataFrame) -> DataFrame:
    """Labelled equipment messages as archive lines with their place and arrival."""
    e = labelled_value(base.equipment(messages))
    return e.select(local_date(F.col("window_start")).cast("string").alias("date"),
                    F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                    "bucket_path", "window_start", *ARRIVAL_ORDER, F.col("out_value").alias("line"))


def archive_lines_of(messages: DataFrame) -> DataFrame:
    """Labelled equipment messages as numbered archive lines."""
    return with_line_numbers(archive_texts(messages), ARRIVAL_ORDER)


def write_archive(spark: SparkSession, messages: DataFrame, root: str,
                  cap_bytes: int = DEFAULT_CAP_BYTES, dates: list[str] | None = None) -> None:
    """Write the archive of ``messages`` under ``root``; with ``dates`` only
    those Seoul dates are (re)written and other date folders are not touched."""
    lines = archive_texts(messages)
    if dates is not None:
        lines = lines.where(F.col("date").isin(*dates))
    write_hourly_archive(spark, lines, root, ARRIVAL_ORDER, cap_bytes)


def archive_equipment_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly JSON-lines archive and return it read back, one row per line."""
    root = job_dir(spark, "archive")
    write_archive(spark, base.messages(spark, folder), root)
    return read_hourly_archive(spark, root)


def archive_read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a newly written archive as lines with their directory values."""
    root = job_dir(spark, "archive")
    write_archive(spark, base.messages(spark, folder), root)
    return read_archive_files(spark, root).where(F.col("line") != "")


def rebuild_archive_dates(spark: SparkSession, folder: str, dates: list[str] | None = None) -> DataFrame:
    """Backfill chosen Seoul dates of the archive from the stream records in batch."""
    root = job_dir(spark, "archive_rebuild")
    write_archive(spark, base.messages(spark, folder), root, dates=dates)
    out = read_hourly_archive(spark, root)
    if dates is not None:
        out = out.where(F.substring("bucket_path", 6, 10).isin(*dates))
    return out


def bundles(messages: DataFrame) -> DataFrame:
    """One row per equipment key and arrival hour with the hour's labelled
    messages in arrival order, each followed by a newline."""
    e = labelled_value(base.equipment(messages))
    item = F.struct(*ARRIVAL_ORDER, F.col("out_value").alias("v"))
    g = e.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                  "window_start", "bucket_path").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return g.select("zone_id", "equip_id", "window_start", "bucket_path",
                    F.size("items").cast("long").alias("record_count"),
                    F.concat(F.array_join(F.transform("items", lambda x: x["v"]), "\n"), F.lit("\n")).alias("payload"))


def bundle_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bundles per equipment key, as the hourly window emits them."""
    return bundles(base.messages(spark, folder))


PREVIEW_CHARS = 200
# An equipment message names its category, which takes over 20 characters: so many messages fill any preview.
PREVIEW_MESSAGES = PREVIEW_CHARS // 20


def window_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key, window start, count, JSON-array size and preview of every hourly bundle.

    The preview is the start of the bundle's directory, a bar and its messages,
    each closed by a newline."""
    e = labelled_value(base.equipment(base.messages(spark, folder))).select(
        F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"), "window_start", "bucket_path",
        *ARRIVAL_ORDER, F.length("out_value").alias("chars"), F.substring("out_value", 1, PREVIEW_CHARS).alias("v"))
    keys = ["zone_id", "equip_id", "window_start", "bucket_path"]
    e = e.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER)))
    g = e.groupBy(*keys).agg(
        F.count("*").alias("record_count"), F.sum("chars").alias("_chars"),
        F.array_sort(F.collect_list(F.when(F.col("n") <= PREVIEW_MESSAGES, F.struct("n", "v")))).alias("_first"))
    text = F.array_join(F.transform("_first", lambda x: F.concat(x["v"], F.lit("\n"))), "")
    preview = F.substring(F.concat("bucket_path", F.lit("|"), text), 1, PREVIEW_CHARS)
    return g.select("zone_id", "equip_id", "window_start", "bucket_path", "record_count",
                    (F.col("_chars") + F.col("record_count") + 1).cast("long").alias("array_chars"),
                    preview.alias("preview"))


def export_topics_to_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write every labelled message into one folder per output topic and return the rows."""
    m = labelled_value(base.messages(spark, folder)).select(
        "shard_id", "sequence_number", "topic", F.col("out_value").alias("value"))
    root = job_dir(spark, "topics")
    m.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/rows")
    written = spark.read.schema(m.schema).parquet(f"{root}/rows").select(*m.columns)
    staging = new_staging(root)
    written.select("topic", "value").write.mode("overwrite").partitionBy("topic").text(staging)

    def name_of(levels):
        kv = dict(x.split("=", 1) for x in levels)
        return f"out/{kv['topic']}", f"part-{__import__('uuid').uuid4().hex}.txt"
    publish_files(spark, staging, root, name_of)
    return written


def labelled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table of every labelled object message, partitioned by Seoul date;
    non-objects go to an error table with their raw text."""
    from .rows import labelled_readings_frame
    root = job_dir(spark, "labelled_readings")
    frame = labelled_readings_frame(spark, folder)
    frame.write.mode("overwrite").partitionBy("kst_date").parquet(f"{root}/readings")
    (base.messages(spark, folder).where(~F.col("is_object"))
     .select("shard_id", "sequence_number", "arrival_ts", F.col("value").alias("raw"))
     .write.mode("overwrite").parquet(f"{root}/errors"))
    return spark.read.schema(frame.schema).parquet(f"{root}/readings").select(
        "shard_id", "sequence_number", "arrival_ts", "category", "sensor_type", "val", "zone_id",
        "equip_id", "event_ts", "time", "danger_level", "label_error", "faulty", "kst_date")


def invalid_reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be labelled, with reason and raw text, written as a table."""
    m = base.messages(spark, folder)
    q = m.where(~F.col("is_object") | F.col("label_error").isNotNull()).select(
        "shard_id", "sequence_number", "arrival_ts",
        F.when(~F.col("is_object"), "not_object").otherwise(F.col("label_error")).alias("reason"),
        F.col("value").alias("raw"))
    out = f"{job_dir(spark, 'quarantine')}/quarantine"
    q.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reading

def parsed_archive(lines: DataFrame) -> DataFrame:
    """Archive lines with their directory parts and the line parsed as an object."""
    d = J.with_object(split_dir(lines), F.col("line"))
    return d.withColumn("is_object", F.col("doc").isNotNull())


def archive_records(lines: DataFrame) -> DataFrame:
    p = parsed_archive(lines).where(F.col("is_object"))
    doc = F.col("doc")
    return p.select(
        "file_path", "line_no", "archive_date", "zone_id", "equip_id",
        J.as_text(J.field(doc, "zoneId")).alias("msg_zone_id"),
        J.as_text(J.field(doc, "equipId")).alias("msg_equip_id"),
        J.as_string(J.field(doc, "sensorType")).alias("sensor_type"),
        J.as_double(J.field(doc, "val")).alias("val"),
        J.as_string(J.field(doc, "time")).alias("time"),
        J.as_int(J.field(doc, "faulty")).alias("faulty"),
        J.as_text(J.field(doc, "dangerLevel")).alias("danger_level_text"),
        J.as_text(J.field(doc, "category")).alias("category"), "line", "dir")


def quarantine_broken_lines(lines: DataFrame, root: str) -> None:
    """Store the non-empty archive lines that aren't objects, with their place, under ``root``."""
    broken = parsed_archive(lines).where(~F.col("is_object") & (F.col("line") != ""))
    broken.select("file_path", "line_no", "line").write.parquet(f"{root}/quarantine")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines as typed rows; partition values stay text and broken lines are set aside."""
    quarantine_broken_lines(base.archive_lines(spark, folder), job_dir(spark, "read_archive"))
    return archive_records(base.archive_lines(spark, folder)).drop("category", "line", "dir")


def relabel_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Label the archived messages anew with the current rules, into the same files under a new root.

    Lines that aren't objects are kept as they are."""
    p = parsed_archive(base.archive_lines(spark, folder))
    read = {"category": J.as_text(J.field(F.col("doc"), "category")), "sensor_type": J.as_string(J.field(F.col("doc"), "sensorType")),
            "val": J.as_double(J.field(F.col("doc"), "val"))}
    fresh = relabelled_value(label_readings(validate_readings(J.computed_once(p, read)))).select(
        "file_path", "line_no", "is_object", "line", "value", "changed")
    root = job_dir(spark, "relabelled_archive")
    fresh.write.parquet(f"{root}/rows")
    fresh = spark.read.schema(fresh.schema).parquet(f"{root}/rows")
    write_files(fresh.select("file_path", "line_no", F.coalesce("value", "line").alias("line")), f"{root}/archive")
    return fresh.where("is_object").select("file_path", "line_no", "value", "changed")


def archive_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, bytes, empty and broken lines per archive directory."""
    p = parsed_archive(base.archive_lines(spark, folder))
    empty = F.col("line") == ""
    return p.groupBy("dir", "archive_date", "zone_id", "equip_id").agg(
        F.countDistinct("file_path").alias("files"),
        F.count(F.when(~empty, 1)).alias("lines"),
        F.count(F.when(empty, 1)).alias("empty_lines"),
        F.count(F.when(~empty & ~F.col("is_object"), 1)).alias("bad_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))


def archive_replay_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly faults recomputed from archived lines against the labels stored at write time."""
    r = archive_records(base.archive_lines(spark, folder))
    rec = F.when(F.col("val").isNotNull(), equipment_faulty(F.lower("sensor_type"), F.col("val")))
    r = r.withColumn("recomputed", rec).withColumn(
        "kst_hour", F.when(F.col("time").isNotNull(), F.substring("time", 1, 13)))
    return r.groupBy("zone_id", "equip_id", "kst_hour").agg(
        F.count("*").alias("readings"), F.count("recomputed").alias("labelled"),
        F.count(F.when(F.col("recomputed") == 1, 1)).alias("faults"),
        F.count(F.when(F.col("faulty") == 1, 1)).alias("stored_faults"),
        F.count(F.when(F.col("recomputed") != F.col("faulty"), 1)).alias("disagreements"))


def archive_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Archived lines written more than once in the same directory."""
    p = parsed_archive(base.archive_lines(spark, folder)).where(F.col("is_object") & (F.col("line") != ""))
    return p.groupBy("dir", "line").agg(
        F.count("*").alias("copies"), F.countDistinct("file_path").alias("files"),
        F.min("file_path").alias("first_file")).where(F.col("copies") > 1)


def archive_date_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Archived messages whose own Seoul date differs from their directory date."""
    r = archive_records(base.archive_lines(spark, folder))
    td = F.substring("time", 1, 10)
    return r.groupBy("archive_date").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("time").isNotNull() & (td != F.col("archive_date")), 1)).alias("other_date"),
        F.count(F.when(F.col("time").startswith("1970-01-01"), 1)).alias("epoch_time"),
        F.count(F.when(F.col("time").isNull(), 1)).alias("no_time"))


def replay_archive_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Archived messages routed to their topics again, lines unchanged; broken lines are set aside."""
    quarantine_broken_lines(base.archive_lines(spark, folder), job_dir(spark, "replay_archive"))
    r = archive_records(base.archive_lines(spark, folder))
    raw = F.coalesce(F.nullif(F.col("category"), F.lit("")), F.lit(UNKNOWN_CATEGORY_TOPIC))
    return r.select("file_path", "line_no", legal_topic(raw).alias("topic"), F.col("line").alias("value"))


def file_starts(lines: DataFrame, cap_bytes: int) -> DataFrame:
    """Where files after the first begin in each ``dir``: the bytes and lines before them, as one array.

    ``lines`` has the columns dir, nbytes, before (bytes) and number.  A file
    goes on until it holds ``cap_bytes``, so it exceeds them by less than a
    line, and the n-th boundary lies at most n lines' length behind n times
    the cap.  Only lines in these short stretches can begin a file; those of a
    directory are looked at one by one.
    """
    longest = lines.groupBy("dir").agg(F.max("nbytes").alias("longest"))
    full = F.floor(F.col("before") / F.lit(cap_bytes))
    near = lines.join(longest, "dir").where((full > 0) & (F.col("before") < full * (F.col("longest") + cap_bytes)))

    def choose(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        start, found = 0, []
        for before, number in sorted(zip(part["before"].tolist(), part["number"].tolist())):
            if before >= start + cap_bytes:
                start = before
                found.append({"before": before, "number": number - 1})
        return pd.DataFrame({"dir": [key[0]], "starts": [found]})

    return near.select("dir", "before", "number").groupBy("dir").applyInPandas(choose, "dir string, starts array<struct<before:long,number:long>>")


def roll_archive_files(spark: SparkSession, folder: str, cap_bytes: int = DEFAULT_CAP_BYTES) -> DataFrame:
    """Compact the archive into files per directory that roll over at ``cap_bytes``.

    Sizes and numbers of earlier lines are summed over stretches of each
    directory side by side.  Broken lines are quarantined, empty lines
    dropped, sources untouched."""
    root = job_dir(spark, "rolled_archive")
    quarantine_broken_lines(base.archive_lines(spark, folder), root)
    p = parsed_archive(base.archive_lines(spark, folder)).where(F.col("line") != "")
    sizes = p.where("is_object").select("dir", "file_path", "line_no", "line", (F.octet_length("line") + 1).cast("long").alias("nbytes"), F.lit(1).alias("one"))
    order, stretch = ["file_path", "line_no"], F.struct("file_path", F.floor(F.col("line_no") / 65536).alias("part"))
    sums = running_sum(sizes.drop("line"), ["dir"], order, "nbytes", stretch, "through")
    sums = stored(running_sum(sums, ["dir"], order, "one", stretch, "number").withColumn("before", F.col("through") - F.col("nbytes")), "roll_sums")
    rolled = sums.join(file_starts(sums, cap_bytes), "dir", "left").withColumn(
        "passed", F.filter(F.coalesce("starts", F.array().cast("array<struct<before:long,number:long>>")), lambda s: s["before"] <= F.col("before")))
    first = F.coalesce(F.get("passed", F.size("passed") - 1)["number"], F.lit(0))
    rolled = rolled.select(*order, "dir", (F.size("passed") + 1).alias("file_seq"), (F.col("number") - first).cast("int").alias("out_line_no"))
    # Stored numbers take so little space that Spark would send all of them to every task by way of the driver.
    rolled = stored(rolled.hint("merge").join(sizes.select(*order, "line"), order), "rolled_lines")
    name = F.format_string("%s/equip-rolled-%06d.json", "dir", "file_seq")
    write_files(rolled.select(name.alias("file_path"), F.col("out_line_no").alias("line_no"), "line"), f"{root}/archive")
    return rolled.select("dir", "file_seq", "out_line_no", "line")
