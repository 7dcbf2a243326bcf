"""Rule boundaries and the serialized labelled message."""

import datetime as dt
import json
import math

from plantstream.operators.messages import label_messages, labelled_value
from plantstream.sources.records import decode_records

BOUNDARIES = [
    ("ENVIRONMENT", "temp", -35, (2, 1, 1)), ("ENVIRONMENT", "temp", 25, (1, 0, 0)),
    ("ENVIRONMENT", "temp", 30, (0, 0, 1)), ("ENVIRONMENT", "temp", 40, (1, 1, 2)),
    ("ENVIRONMENT", "humid", 60, (0, 0, 1)), ("ENVIRONMENT", "humid", 80, (1, 2, 2)),
    ("ENVIRONMENT", "vibration", 2.8, (0, 0, 1)), ("ENVIRONMENT", "vibration", 7.1, (1, 1, 2)),
    ("ENVIRONMENT", "current", 7, (0, 1, 1)), ("ENVIRONMENT", "current", 30, (1, 1, 2)),
    ("ENVIRONMENT", "dust", 75, (0, 0, 1)), ("ENVIRONMENT", "dust", 150, (1, 1, 2)),
    ("ENVIRONMENT", "voc", 300, (0, 1, 1)), ("ENVIRONMENT", "voc", 1000, (1, 1, 2)),
    ("EQUIPMENT", "temp", 61, (1, 1, 0)), ("EQUIPMENT", "temp", 81, (0, 1, 1)),
    ("EQUIPMENT", "humid", 38.18, (1, 1, 0)), ("EQUIPMENT", "humid", 61.86, (0, 1, 1)),
    ("EQUIPMENT", "vibration", 0.88, (1, 1, 0)), ("EQUIPMENT", "vibration", 2.34, (0, 1, 1)),
    ("EQUIPMENT", "pressure", 25.36, (1, 1, 0)), ("EQUIPMENT", "pressure", 46.12, (0, 1, 1)),
    ("EQUIPMENT", "active_power", 14974, (1, 1, 0)), ("EQUIPMENT", "active_power", 91500, (0, 1, 1)),
    ("EQUIPMENT", "reactive_power", 9771, (1, 1, 0)), ("EQUIPMENT", "reactive_power", 48265, (0, 1, 1)),
    ("WEARABLE", "heartRate", 60, (2, 0, 0)), ("WEARABLE", "heartRate", 140, (0, 0, 2)),
]


def _frame(spark, payloads):
    arrival = dt.datetime(2024, 1, 1, 15, 0, 2, tzinfo=dt.timezone.utc)
    rows = [("s", str(i), "k", arrival, p.encode()) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "shard_id string, sequence_number string, partition_key string, "
                                     "arrival_ts timestamp, data binary")
    return df


def test_every_threshold_and_its_neighbours(spark):
    payloads, expected = [], []
    for cat, sensor, t, labels in BOUNDARIES:
        for v, want in zip((math.nextafter(t, -math.inf), float(t), math.nextafter(t, math.inf)), labels):
            payloads.append(json.dumps({"category": cat, "sensorType": sensor, "val": v}))
            expected.append(want)
    out = label_messages(decode_records(_frame(spark, payloads))).collect()
    got = {int(r["sequence_number"]): (r["danger_level"] if r["danger_level"] is not None else r["faulty"]) for r in out}
    assert [got[i] for i in range(len(payloads))] == expected


def test_heart_rate_rule_as_shipped(spark):
    p = [json.dumps({"category": "WEARABLE", "sensorType": "heartRate", "val": 150})]
    on = label_messages(decode_records(_frame(spark, p))).first()
    off = label_messages(decode_records(_frame(spark, p)), heart_rate_rule=False).first()
    assert on["danger_level"] == 2 and off["danger_level"] is None


def test_golden_message(spark):
    base = ('{"category":"EQUIPMENT","sensorType":"temp","val":70.5,"zoneId":"Z001","equipId":"E001",'
            '"utc_ingestion_time":1704121199999,"timezone":"UTC","extra":{"k":[1,null]}}')
    no_time = '{"category":"EQUIPMENT","sensorType":"temp","val":"70.5","timezone":"UTC","faulty":9}'
    unknown = '{"category":"EQUIPMENT","sensorType":"noise","val":1,"faulty":9,"dangerLevel":"x"}'
    out = labelled_value(label_messages(decode_records(_frame(spark, [base, no_time, unknown])))).collect()
    got = {r["sequence_number"]: json.loads(r["out_value"]) for r in out}
    assert got["0"] == {"category": "EQUIPMENT", "sensorType": "temp", "val": 70.5, "zoneId": "Z001",
                        "equipId": "E001", "extra": {"k": [1, None]},
                        "time": "2024-01-01T23:59:59.999000", "faulty": 0}
    # no payload time: arrival clock, timezone kept; error label, incoming faulty kept
    assert got["1"]["time"] == "2024-01-02T00:00:02.000000" and got["1"]["timezone"] == "UTC"
    assert got["1"]["dangerLevel"] == "invalid_value" and got["1"]["faulty"] == 9
    # unknown equipment sensor: no label written, incoming fields survive
    assert got["2"]["faulty"] == 9 and got["2"]["dangerLevel"] == "x"
