"""Where archives are written, and merge tables after an interrupted batch."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from plantstream.plans import archive
from plantstream.sinks import merge_table
from plantstream.sinks.archive import full_address, read_archive_files, read_hourly_archive
from plantstream.sources.records import SHARD_RECORD_SCHEMA


def test_addresses_name_their_file_system(spark):
    assert full_address(spark, "/data/my archive") == "file:///data/my%20archive"
    assert full_address(spark, "file:/data/a") == full_address(spark, "file:///data/a") == "file:///data/a"


def test_archive_round_trip_under_a_file_address(spark, data_dir, scratch):
    messages = archive.base.messages(spark, os.path.join(data_dir, "sf0.001"))
    archive.write_archive(spark, messages, f"file:{scratch}/hourly archive")
    columns = ["bucket_path", "window_start", "line_no", "line"]
    back = read_hourly_archive(spark, f"{scratch}/hourly archive").select(*columns)
    lines = archive.archive_lines_of(messages).select(*columns)
    assert back.count() > 0 and back.exceptAll(lines).isEmpty() and lines.exceptAll(back).isEmpty()


def test_interrupted_batch_leaves_the_table_in_force(spark, scratch, monkeypatch):
    def merge(ids):
        def add(table, fresh):
            return table.union(fresh.select("id", F.lit(1).cast("long")))
        batch = spark.createDataFrame([(i,) for i in ids], "id string")
        return merge_table.merge_batch(spark, scratch, batch, ["id"], "id string, n long", "id string", add)

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    read = lambda: sorted(r["id"] for r in merge_table.read_table(spark, scratch, "id string, n long").collect())
    merge(["a", "b"])
    with monkeypatch.context() as patched:
        patched.setattr(merge_table, "_publish", stop)
        with pytest.raises(RuntimeError):
            merge(["b", "c"])
    assert read() == ["a", "b"]
    assert merge(["b", "c"]) == 2
    assert read() == ["a", "b", "c"]


def test_audit_previews_start_the_bundle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    keys = ["zone_id", "equip_id", "window_start"]
    audit = archive.window_audit(spark, folder).select(*keys, "record_count", "preview")
    bundles = archive.bundle_windows(spark, folder).select(
        *keys, "record_count", F.substring(F.concat_ws("|", "bucket_path", "payload"), 1, 200).alias("preview"))
    assert audit.count() > 0 and audit.exceptAll(bundles).isEmpty() and bundles.exceptAll(audit).isEmpty()


def test_files_read_in_splits_return_odd_ids_and_line_numbers(spark, scratch):
    # Messages made up for the test, with ids that a folder can't be named by.
    ids = ["007", "a/b=c|%d e", "é +~", "x" * 400, "x" * 399 + "y", "", None]
    rows = [(f"{n:05d}", "s", "k", dt.datetime(2024, 3, 1, 0, n % 60, tzinfo=dt.timezone.utc),
             bytearray(json.dumps({"category": "EQUIPMENT", "zoneId": "z", "equipId": ids[n % 7], "n": n}).encode())) for n in range(700)]
    records = spark.createDataFrame(rows, SHARD_RECORD_SCHEMA)
    archive.write_archive(spark, archive.base.labelled(records), scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_archive_files(spark, scratch)
        assert lines.rdd.getNumPartitions() > 1
        found = {}
        for r in lines.collect():
            found.setdefault((r.archive_date, r.zone_id, r.equip_id), {})[r.line_no] = json.loads(r.line)["n"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {}
    for number, _, _, arrival, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        want.setdefault(("2024-03-01", "z", ids[int(number) % 7] or "unknown"), []).append(int(number))
    assert {key: [n for _, n in sorted(lines.items())] for key, lines in found.items()} == want
    assert all(sorted(lines) == list(range(1, len(lines) + 1)) for lines in found.values())


def _hours_of(equipment, hours):
    """Messages made up for the test, one for each equipment and hour."""
    return [(f"{e:03d}{h:02d}", "s", "k", dt.datetime(2024, 3, 1, h, tzinfo=dt.timezone.utc),
             bytearray(json.dumps({"category": "EQUIPMENT", "zoneId": "z", "equipId": f"e{e}"}).encode()))
            for e in range(equipment) for h in range(hours)]


def test_tasks_read_many_small_files_each(spark, scratch):
    records = spark.createDataFrame(_hours_of(20, 3), SHARD_RECORD_SCHEMA)
    archive.write_archive(spark, archive.base.labelled(records), scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for lines in read_archive_files(spark, scratch), read_hourly_archive(spark, scratch):
            assert lines.count() == 60
            assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_on_through_the_files_of_an_hour(spark, scratch):
    records = spark.createDataFrame(_hours_of(2, 1) * 5, SHARD_RECORD_SCHEMA)
    archive.write_archive(spark, archive.base.labelled(records), scratch, cap_bytes=200)
    assert read_archive_files(spark, scratch).select("file_path").distinct().count() > 2
    found = sorted((r.bucket_path[-2:], r.line_no) for r in read_hourly_archive(spark, scratch).collect())
    assert found == [(e, n) for e in ("e0", "e1") for n in range(1, 6)]


def test_an_empty_archive_has_no_lines(spark, scratch):
    archive.write_archive(spark, archive.base.labelled(spark.createDataFrame([], SHARD_RECORD_SCHEMA)), scratch)
    assert read_archive_files(spark, scratch).count() == read_hourly_archive(spark, scratch).count() == 0


def test_only_broken_lines_are_set_aside(spark, scratch):
    rows = [("d/equip-1.json", i + 1, line) for i, line in enumerate(['{"a":1}', "", "[1]", '{"cut":'])]
    archive.quarantine_broken_lines(spark.createDataFrame(rows, "file_path string, line_no int, line string"), scratch)
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [3, 4]


def test_a_written_step_leaves_no_shuffle_files(spark):
    from plantstream.session import stored
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffled()
    rows = stored(spark.range(1000).repartition(3, "id"), "shuffled_step")
    time.sleep(1)
    assert not shuffled() - before
    assert rows.count() == 1000
