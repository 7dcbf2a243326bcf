"""Conditions around faults, hourly grids, trends and new labels against plain versions on small inputs."""

import datetime as dt
import json
import random

import numpy as np
import pytest

from plantstream.plans import archive, context
from plantstream.sources.records import SHARD_RECORD_SCHEMA

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
AMBIENT = ["temp", "humid", "vibration", "current", "dust", "voc"]


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    """Made-up readings of two days with ties, copies, odd zones and silent hours; their messages and the folder."""
    rng, rows = random.Random(2), []
    for n in range(900):
        minute = rng.randrange(0, 2880, 5)
        if 600 < minute < 1300 and n % 9:
            continue
        equipment = n % 2 == 0
        m = {"category": "EQUIPMENT" if equipment else "environment", "zoneId": rng.choice(["a", "a", "a", "b", "A", "", None]),
             "equipId": rng.choice(["e1", "e2", None]), "sensorType": rng.choice(["temp", "HUMID", "vibration", "noise"]),
             "val": rng.choice([70, 50.5, 1.0, 900, "7"]), "utc_ingestion_time": int((START.timestamp() + 60 * minute) * 1000)}
        rows.append((f"{n:04d}", "s", "k", START + dt.timedelta(minutes=minute + rng.choice([0, 0, 3])), bytearray(json.dumps(m).encode())))
    rows += rows[:20]
    folder = str(tmp_path_factory.mktemp("plant"))
    spark.createDataFrame(rows, SHARD_RECORD_SCHEMA).repartition(3).write.parquet(f"{folder}/shard_records.parquet")
    once = {r[0]: dict(json.loads(r[4]), seq=r[0], arrival=r[3]) for r in rows}
    return folder, list(once.values())


NORMAL = {"temp": (61, 81), "humid": (38.18, 61.86), "vibration": (0.88, 2.34)}


def _equipment(messages):
    return [dict(m, kind=m["sensorType"].lower()) for m in messages if m["category"] == "EQUIPMENT" and m["sensorType"].lower() in NORMAL and m["val"] != "7"]


def test_faults_find_the_latest_conditions(spark, plant):
    folder, messages = plant
    got = {r.sequence_number: tuple(r[f"env_{k}"] for k in AMBIENT) for r in context.fault_context(spark, folder).collect()}
    want = {}
    for f in _equipment(messages):
        low, high = NORMAL[f["kind"]]
        if not low < f["val"] < high:
            found = []
            for kind in AMBIENT:
                near = [(m["utc_ingestion_time"], m["arrival"], m["seq"], m["val"]) for m in messages
                        if m["category"] == "environment" and m["zoneId"] and m["zoneId"] == f["zoneId"] and m["sensorType"].lower() == kind
                        and m["val"] != "7" and 0 <= f["utc_ingestion_time"] - m["utc_ingestion_time"] <= 3_600_000]
                found.append(max(near)[3] if near else None)
            want[f["seq"]] = tuple(found)
    assert got == want and any(v[0] is not None for v in want.values())


def test_hours_have_no_gaps(spark, plant):
    folder, messages = plant
    by_key = {}
    for m in _equipment(messages):
        by_key.setdefault((m["zoneId"] or "unknown", m["equipId"] or "unknown"), []).append(m)
    want = {}
    for key, found in by_key.items():
        hour = min(m["arrival"] for m in found).replace(minute=0)
        while hour <= max(m["arrival"] for m in found):
            end = hour + dt.timedelta(hours=1)
            values = []
            for kind in NORMAL:
                last = max(((m["arrival"], m["seq"], m["val"]) for m in found if m["kind"] == kind and end - dt.timedelta(hours=6) <= m["arrival"] < end), default=None)
                values.append(last and last[2])
            want[(*key, hour.replace(tzinfo=None))] = (sum(hour <= m["arrival"] < end for m in found), *values)
            hour = end
    rows = context.equipment_hour_grid(spark, folder).selectExpr("*", "date_format(hour_start, 'yyyy-MM-dd HH:mm') h").collect()
    assert {(r.zone_id, r.equip_id, dt.datetime.fromisoformat(r.h)): (r.readings, r.temp, r.humid, r.vibration) for r in rows} == want
    assert len(rows) == len(want)


def test_trends_match_a_least_squares_fit(spark, plant):
    folder, messages = plant
    newest, groups = max(m["arrival"] for m in messages), {}
    for m in _equipment(messages):
        groups.setdefault((m["zoneId"] or "unknown", m["equipId"] or "unknown", m["kind"]), []).append(((m["arrival"] - newest).total_seconds() / 86400, m["val"]))
    rows = context.sensor_drift(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        points = groups[r.zone_id, r.equip_id, r.sensor_type]
        assert r.readings == len(points)
        if len(points) < 10:
            assert r.slope_per_day is r.level is r.days_to_fault is None
            continue
        slope, level = np.polyfit(*zip(*points), 1)
        assert r.slope_per_day == pytest.approx(slope) and r.level == pytest.approx(level)
        low, high = NORMAL[r.sensor_type]
        left = 0 if not low < level < high else ((high if slope > 0 else low) - level) / slope
        assert r.days_to_fault == (pytest.approx(left) if left <= 90 else None)


def test_archived_messages_get_current_labels(spark, scratch):
    lines = ['{"category":"EQUIPMENT","sensorType":"temp","val":70,"faulty":1,"x":{"y":[1]}}',  # wrong label
             '{"category":"EQUIPMENT","sensorType":"temp","val":70,"faulty":0.0,"time":"t"}', '{"category":"EQUIPMENT","sensorType":"odd","val":1,"faulty":1}',
             '{"category":"ENVIRONMENT","sensorType":"temp","val":"7","dangerLevel":2}', '{"category":"ENVIRON', ""]
    folder = "EQUIPMENT/date=2024-03-01/zone_id=a%2Fb/equip_id=e"
    spark.createDataFrame([(f"{folder}/equip-1.json", i + 1, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string").write.parquet(f"{scratch}/archive_lines.parquet")
    got = {r.line_no: (json.loads(r.value), r.changed) for r in archive.relabel_archive(spark, scratch).collect()}
    want = {1: (dict(json.loads(lines[0]), faulty=0), True), 2: (json.loads(lines[1]), False), 3: (json.loads(lines[2]), False),
            4: (dict(json.loads(lines[3]), dangerLevel="invalid_value"), True)}
    assert got == want
