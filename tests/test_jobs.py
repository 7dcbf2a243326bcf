"""Jobs over the landed tables: laws that must hold on any input."""

import os

from pyspark.sql import functions as F

from plantstream.plans import archive, dedup, merges, reports, rows, sequences
from plantstream.session import table_path
from plantstream.sinks.archive import read_hourly_archive


def _dir(data_dir, name="sf0.001"):
    return os.path.join(data_dir, name)


def _multiset(df, cols):
    return sorted(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_hourly_fault_laws(spark, data_dir):
    h = reports.hourly_equipment_faults(spark, _dir(data_dir))
    bad = h.where((F.col("readings") < F.col("labelled") + F.col("errors")) | (F.col("faults") > F.col("labelled")))
    assert bad.count() == 0
    total = h.agg(F.sum("readings")).first()[0]
    assert total == rows.archive_bucket_paths(spark, _dir(data_dir)).count()


def test_row_jobs_keep_every_record(spark, data_dir):
    n = spark.read.parquet(table_path(_dir(data_dir), "shard_records")).count()
    assert rows.decode_shard_records(spark, _dir(data_dir)).count() == n
    assert rows.parse_sensor_messages(spark, _dir(data_dir)).count() == n
    assert rows.label_route_shard_stream(spark, _dir(data_dir)).count() == n


def test_archive_holds_each_equipment_message(spark, data_dir):
    lines = archive.archive_equipment_hourly(spark, _dir(data_dir))
    bundles = archive.bundle_windows(spark, _dir(data_dir))
    assert lines.count() == bundles.agg(F.sum("record_count")).first()[0]
    exploded = bundles.select("bucket_path", "window_start",
                              F.explode(F.split(F.regexp_replace("payload", "\n$", ""), "\n")).alias("line"))
    assert _multiset(lines, ["bucket_path", "window_start", "line"]) == _multiset(
        exploded, ["bucket_path", "window_start", "line"])


def test_archive_rolls_small_cap(spark, data_dir, scratch):
    root = os.path.join(scratch, "archive")
    msgs = archive.base.messages(spark, _dir(data_dir))
    archive.write_archive(spark, msgs, root, cap_bytes=1024)
    back = read_hourly_archive(spark, root)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root + "/EQUIPMENT")
             .select("path", "length").collect())
    assert files and all(os.path.basename(r["path"]).startswith("equip-") for r in files)
    assert all(r["path"].endswith(".json") for r in files)
    ref = archive.archive_lines_of(msgs)
    assert _multiset(back, ["bucket_path", "window_start", "line_no", "line"]) == _multiset(
        ref, ["bucket_path", "window_start", "line_no", "line"])
    # rerunning on the same input leaves the same archive
    archive.write_archive(spark, msgs, root, cap_bytes=1024)
    assert read_hourly_archive(spark, root).count() == back.count()


def test_roll_archive_files_cap(spark, data_dir):
    r = archive.roll_archive_files(spark, _dir(data_dir), cap_bytes=2048).toPandas()
    r["n"] = r["line"].str.encode("utf-8").str.len() + 1
    for (_d, _s), g in r.groupby(["dir", "file_seq"]):
        g = g.sort_values("out_line_no")
        assert list(g["out_line_no"]) == list(range(1, len(g) + 1))
        assert g["n"].iloc[:-1].sum() < 2048
    kept = archive.parsed_archive(archive.base.archive_lines(spark, _dir(data_dir))).where(
        F.col("is_object") & (F.col("line") != ""))
    assert len(r) == kept.count()


def test_merge_tables_are_idempotent(spark, data_dir, scratch):
    e = archive.base.equipment(archive.base.messages(spark, _dir(data_dir)))
    root = os.path.join(scratch, "hourly")
    dates = merges.batch_dates(e)
    merges.merge_hourly_faults(spark, root, e, dates)
    once = _multiset(merges.merge_hourly_faults(spark, root, e, dates[:1]), ["zone_id", "equip_id", "hour_start", "readings"])
    direct = e.dropDuplicates(["shard_id", "sequence_number"]).groupBy(
        F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
        F.date_trunc("hour", "event_ts").alias("hour_start")).agg(F.count("*").alias("readings"))
    assert once == _multiset(direct, ["zone_id", "equip_id", "hour_start", "readings"])


def test_dedup_law(spark, data_dir):
    d = dedup.dedup_readings(spark, _dir(data_dir))
    src = spark.read.parquet(table_path(_dir(data_dir), "shard_records"))
    assert d.count() == src.select("partition_key", "data").distinct().count()


def test_odd_tables_run(spark, data_dir):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        return
    for job in (reports.hourly_equipment_faults, reports.equipment_clock_lag, sequences.fault_streaks,
                archive.read_archive, reports.schema_drift_report):
        job(spark, odd).count()
