"""Iterative models run until nothing changes."""

import datetime as dt
import json

from plantstream.plans import models
from plantstream.sources.records import SHARD_RECORD_SCHEMA


def test_trimming_goes_on_until_nothing_is_removed(spark, monkeypatch):
    # Made-up readings, each ten times the one before: a round removes only the greatest.
    readings = spark.createDataFrame([("temp", 10.0 ** i) for i in range(-110, 15)], "sensor_lc string, val double").coalesce(1)
    monkeypatch.setattr(models, "_valid", lambda *_: readings)
    row = models.trimmed_baseline(spark, "").first()
    assert (row.n_start, row.n_kept, row.rounds) == (125, 10, 116)


def test_models_of_very_few_readings(spark, scratch):
    """Three hours of readings of two equal machines, made up for the test: every job still answers for each."""
    rows = []
    for n in range(36):
        body = {"category": "EQUIPMENT", "zoneId": "z", "equipId": f"e{n % 2}", "sensorType": models.SENSORS[n // 2 % 6], "val": 50.0}
        rows.append((str(n), "s", "k", dt.datetime(2024, 3, 1, n // 12, tzinfo=dt.timezone.utc), bytearray(json.dumps(body).encode())))
    spark.createDataFrame(rows, SHARD_RECORD_SCHEMA).write.parquet(f"{scratch}/shard_records.parquet")
    assert [r.cluster for r in models.kmeans_equipment_profiles(spark, scratch).collect()] == [0, 0]
    assert models.anomaly_scores(spark, scratch).where("score is not null").count() == 36
    assert [r.forecast for r in models.reading_forecast(spark, scratch).collect()] == [50.0] * 12
    hours = models.predict_next_hour_faults(spark, scratch).collect()
    assert sorted(str(r.faulty_next_hour) for r in hours) == ["1"] * 4 + ["None"] * 2
