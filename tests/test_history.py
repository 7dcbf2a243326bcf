"""Histories, visits, energy and repaired clocks against plain versions on small made-up inputs."""

import datetime as dt
import hashlib
import json
import random

import pytest

from plantstream.plans import history
from plantstream.sources.records import SHARD_RECORD_SCHEMA

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
MS = int(START.timestamp() * 1000)


def _land(spark, folder, messages):
    """Messages as (arrival minute, fields), each delivered once but for the first, which comes twice."""
    rows = [(f"{n:04d}", "s", str(m.get("key", "k")), START + dt.timedelta(minutes=minute), bytearray(json.dumps(m).encode())) for n, (minute, m) in enumerate(messages)]
    spark.createDataFrame([rows[0], *rows], SHARD_RECORD_SCHEMA).repartition(3).write.parquet(f"{folder}/shard_records.parquet")


def _equipment(val, kind="temp", **more):
    return {"category": "EQUIPMENT", "zoneId": "z", "equipId": "e", "sensorType": kind, "val": val, **more}


def test_power_holds_until_the_next_reading(spark, scratch):
    # 21:00 in Seoul; the third reading is two hours before midnight there and holds for six.
    _land(spark, scratch, [(0, _equipment(20_000, "active_power")), (30, _equipment(1, "temp")), (60, _equipment(-10_000, "Active_Power")),
                           (60, _equipment(30_000, "active_power")), (2000, _equipment(5, "temp"))])
    got = {str(r.kst_date): (r.covered_hours, r.kwh) for r in history.equipment_energy_daily(spark, scratch).collect()}
    assert got == {"2024-03-01": (pytest.approx(3), pytest.approx(20 + 60)), "2024-03-02": (pytest.approx(4), pytest.approx(120))}


def test_proposed_ranges_gain_and_lose_faults(spark, scratch):
    _land(spark, scratch, [(0, _equipment(62)), (1, _equipment(70)), (2, _equipment(37, "HUMID")), (3, _equipment(500, "rpm")), (4, _equipment("x"))])
    got = {r.sensor_type: tuple(r)[3:] for r in history.rule_change_backtest(spark, scratch).collect()}
    assert got == {"temp": (2, 0, 1, 1, 0), "humid": (1, 1, 0, 0, 1), "rpm": (1, 0, 1, 1, 0)}


def test_visits_follow_zones_and_gaps(spark, scratch):
    rng, messages = random.Random(4), []
    for minute in sorted(rng.sample(range(4000), 150)):
        messages.append((minute, {"category": "wearable", "workerId": rng.choice(["w1", "w2", ""]), "zoneId": rng.choice(["a", "a", "b", None]),
                                  "utc_ingestion_time": MS + 60_000 * minute}))
    _land(spark, scratch, messages)
    want, last = [], {}
    for minute, m in messages:
        worker, zone = m["workerId"], m["zoneId"]
        if not worker or not zone:
            continue
        visit = last.get(worker)
        if visit is None or visit[2] != zone or minute - visit[4] > 30:
            if visit:
                visit[6] = zone
            visit = last[worker] = [worker, visit[1] + 1 if visit else 1, zone, minute, minute, 0, None]
            want.append(visit)
        visit[4], visit[5] = minute, visit[5] + 1
    minutes = lambda c: f"int((unix_millis({c}) - {MS}) / 60000)"
    got = history.worker_zone_visits(spark, scratch).selectExpr("worker_id", "visit_no", "zone_id", minutes("entered"), minutes("last_seen"), "messages", "next_zone")
    assert sorted(map(list, got.collect()), key=str) == sorted(want, key=str)


def test_pseudonyms_replace_only_the_ids(spark, scratch):
    ids = ["w1", "", None, {"a": 1}, 7]
    _land(spark, scratch, [(i, {"category": "WEARABLE", "workerId": x, "note": "w1", "n": i}) for i, x in enumerate(ids)] + [(9, {"category": "WEARABLE", "n": 9})])
    got = {json.loads(r.value)["n"]: (r.worker, json.loads(r.value)) for r in history.pseudonymize_wearables(spark, scratch).collect()}
    name = lambda x: hashlib.sha256(f"demo:{x}".encode()).hexdigest()
    assert [got[i][0] for i in range(5)] == [got[i][1]["workerId"] for i in range(5)] == [name("w1"), "", None, "", name("7")]
    assert got[0][1]["note"] == "w1" and got[9][0] is None and "workerId" not in got[9][1] and "deviceId" not in got[0][1]


def test_every_message_gets_a_believable_time(spark, scratch):
    times = [(0, MS - 1000), (1, MS + 60_000 - 3000), (2, MS + 120_000 - 5000), (3, MS // 1000), (4, None), (5, "abc"), (6, 1 << 62), (7, MS + 7 * 60_000 + 5001)]
    _land(spark, scratch, [(m, {"utc_ingestion_time": t}) for m, t in times] + [(8, {"key": "new"})])
    got = [(r.sequence_number, r.source, r.lag) for r in history.repair_event_times(spark, scratch).selectExpr(
        "*", "unix_millis(arrival_ts) - unix_millis(event_ts) lag").distinct().collect()]
    guesses = [(f"{n:04d}", "estimated", 3000) for n in (4, 5, 6, 7)]
    assert sorted(got) == sorted([("0000", "payload", 1000), ("0001", "payload", 3000), ("0002", "payload", 5000), ("0003", "seconds", 180_000),
                                  *guesses, ("0008", "estimated", 0)])


def test_a_reading_counts_once_in_archive_and_stream(spark, scratch):
    _land(spark, scratch, [(0, _equipment(90, msgId="m1", utc_ingestion_time=MS)), (1, _equipment(70, msgId="m2", utc_ingestion_time=MS))])
    line = json.dumps(_equipment(90.0, "TEMP", msgId="m1", time="2024-03-01T21:00:00.000000", faulty=0))
    old = json.dumps(_equipment(70, msgId="m0", time="2024-02-23T21:00:00.000000"))
    spark.createDataFrame([("d/equip-1.json", 1, line), ("d/equip-2.json", 1, line), ("d/equip-2.json", 2, old), ("d/equip-2.json", 3, "{cut")],
                          "file_path string, line_no int, line string").write.parquet(f"{scratch}/archive_lines.parquet")
    assert {r.msg_id: (r.faulty, r.archived, r.streamed) for r in history.reading_history(spark, scratch).collect()} == {"m0": (0, 1, 0), "m1": (1, 2, 2), "m2": (0, 0, 1)}
    weeks = {str(r.week_start): (r.labelled, r.faults, r.fault_rate, r.prev_rate, r.change) for r in history.weekly_fault_trend(spark, scratch).collect()}
    assert weeks == {"2024-02-19": (1, 0, 0.0, None, None), "2024-02-26": (2, 1, 0.5, 0.0, 0.5)}
