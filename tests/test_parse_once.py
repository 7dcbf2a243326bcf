"""Filters read parsed fields; they don't parse again."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from plantstream.plans import archive, merges, models, reports, rows
from plantstream.functions.topics import filter_to_regex, legal_topic


def parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")


@pytest.mark.parametrize("job", [reports.hourly_equipment_faults, reports.daily_zone_danger, archive.bundle_windows])
def test_filtered_jobs_parse_as_often_as_the_plain_parse(spark, data_dir, job):
    folder = f"{data_dir}/sf0.001"
    assert parses(job(spark, folder)) == parses(rows.parse_sensor_messages(spark, folder))


def test_parsed_fields_are_computed_outside_the_generator(spark, data_dir):
    plan = rows.parse_sensor_messages(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString().lower()
    generators = [line for line in plan.splitlines() if "generate inline" in line]
    assert generators and not any("variant" in line or "parsejson" in line for line in generators)


def test_topic_names_and_filters_see_line_breaks(spark):
    from pyspark.sql import functions as F
    # Names made up for the test.
    df = spark.createDataFrame([("EQUIPMENT\n",), ("EQUIPMENT",), ("sensor/a\nb",)], "t string")
    assert [r[0] for r in df.select(legal_topic(F.col("t"))).collect()] == ["sensor.error_topic", "EQUIPMENT", "sensor.error_topic"]
    assert [r[0] for r in df.select(F.col("t").rlike(filter_to_regex("sensor/#"))).collect()] == [False, False, True]


def test_payload_times_beyond_the_clock_are_reported(spark, scratch):
    # A message made up for the test: its time lies far outside any calendar.
    data = b'{"category": "EQUIPMENT", "utc_ingestion_time": -99999999999999999999}'
    spark.createDataFrame([("1", "shardId-0", "E1", dt.datetime(2025, 6, 2), bytearray(data))],
                          "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary"
                          ).write.parquet(f"{scratch}/shard_records.parquet")
    assert [r["kind"] for r in reports.timestamp_anomalies(spark, scratch).collect()] == ["out_of_range"]


def test_days_and_scores_are_read_from_stored_readings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    messages = archive.base.equipment(archive.base.messages(spark, folder))
    batches = [batch for _, batch in merges.day_batches(spark, messages, merges.batch_dates(messages)[:2])]
    assert [parses(batch) for batch in batches] == [0, 0]
    assert parses(models.anomaly_scores(spark, folder)) == 0


def test_exported_texts_are_taken_from_the_written_rows(spark, data_dir, monkeypatch):
    text, found = DataFrameWriter.text, []
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, *a, **k: (found.append(parses(self._df)), text(self, *a, **k))[1])
    archive.export_topics_to_folders(spark, f"{data_dir}/sf0.001")
    assert found == [0]


def test_rolled_lines_are_not_sent_to_every_task(spark, data_dir, monkeypatch):
    stored, plans = archive.stored, {}

    def seen(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, job)

    monkeypatch.setattr(archive, "stored", seen)
    archive.roll_archive_files(spark, f"{data_dir}/sf0.001")
    assert "SortMergeJoin [file_path" in plans["rolled_lines"]
    assert "BroadcastHashJoin [dir" not in plans["roll_sums"]
