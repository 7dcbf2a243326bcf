"""Frequent values, rolled files and clamped clock lags against plain versions."""

import datetime as dt
import json
import random

from plantstream.operators.frequent import frequent_values
from plantstream.plans import archive, reports, sketches
from plantstream.sources.records import SHARD_RECORD_SCHEMA


def test_estimates_stay_within_the_bound(spark):
    rng = random.Random(5)
    values = [f"k{int(rng.paretovariate(0.6)) % 5000}" for _ in range(30_000)] + [None]
    table = spark.createDataFrame([(v,) for v in values], "k string").repartition(7)
    found = {r.value: r.estimate for r in frequent_values(table, "k", 50).collect()}
    assert len(found) <= 50
    for value in set(values) - {None}:
        true = values.count(value)
        assert true - len(values) / 50 <= found.get(value, 0) <= true


def test_heavy_keys(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.partition_key: r.records for r in reports.key_skew_report(spark, folder).collect()}
    total = sum(counts.values())
    found = {r.partition_key: r.est_records for r in sketches.heavy_hitter_keys(spark, folder).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(found) <= {k for k, n in counts.items() if n >= 0.009 * total}
    assert all(abs(found[k] - counts[k]) <= 0.001 * total for k in found)


def test_files_roll_where_a_writer_would_roll_them(spark, scratch):
    rng, rows, want = random.Random(6), [], []
    for name in ("a", "b", "c"):
        folder, size, seq, number = f"EQUIPMENT/date=2024-03-01/zone_id=z/equip_id={name}", 0, 1, 0
        for file in range(3):
            for line in range(1, 120):
                text = "" if line % 17 == 0 else json.dumps({"n": "x" * rng.choice([1, 5, 40])}) if line % 13 else "{cut"
                rows.append((f"{folder}/equip-{file}.json", line, text))
                if text.endswith("}"):
                    if size >= 400:
                        size, seq, number = 0, seq + 1, 0
                    size, number = size + len(text) + 1, number + 1
                    want.append((folder, seq, number, text))
    spark.createDataFrame(rows, "file_path string, line_no int, line string").repartition(4).write.parquet(f"{scratch}/archive_lines.parquet")
    assert sorted(map(tuple, archive.roll_archive_files(spark, scratch, cap_bytes=400).collect())) == sorted(want)


def test_lags_beyond_the_range_count_as_its_ends(spark, scratch):
    # Payload times made up for the test.
    rows = [(str(i), "s", "k", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), bytearray(json.dumps(
        {"category": "EQUIPMENT", "equipId": "e", "utc_ingestion_time": t}).encode())) for i, t in enumerate([-(1 << 63), (1 << 63) - 1, 1709251200000])]
    spark.createDataFrame(rows, SHARD_RECORD_SCHEMA).write.parquet(f"{scratch}/shard_records.parquet")
    r = reports.equipment_clock_lag(spark, scratch).first()
    assert (r.timed, r.min_lag_ms, r.median_lag_ms, r.max_lag_ms, r.ahead) == (3, 1709251200000 - (1 << 63) + 1, 0, (1 << 63) - 1, 1)
