"""Strict parsing of message text and typed field extraction."""

import datetime as dt

from pyspark.sql import functions as F

from plantstream.operators.messages import label_messages, labelled_value
from plantstream.sources.records import decode_records


def _run(spark, payloads):
    arrival = dt.datetime(2024, 1, 1, 15, 0, 2, tzinfo=dt.timezone.utc)
    rows = [("s", str(i), "k", arrival, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "shard_id string, sequence_number string, partition_key string, "
                                     "arrival_ts timestamp, data binary")
    out = labelled_value(label_messages(decode_records(df)))
    return {r["sequence_number"]: r for r in out.collect()}


def test_object_detection(spark):
    cases = {
        b'{"a":1}': True,
        b' \n{"a":1}\r\n\t': True,
        b'\xef\xbb\xbf{"a":1}': True,
        b'{"a":1} x': False,
        b'{"a":1}{"b":2}': False,
        b'{"a":1}]{"b":2}': False,
        b'{"a":1},{"b":2}': False,
        b'{"a":1}\x0c': False,
        b'[{"a":1}]': False,
        b'null': False,
        b'': False,
        b'PING': False,
        b'{"a":[1,2]}': True,
        b'{"a":': False,
    }
    got = _run(spark, list(cases))
    for i, (payload, expected) in enumerate(cases.items()):
        assert got[str(i)]["is_object"] == expected, payload


def test_strict_types(spark):
    p = [
        b'{"category":"EQUIPMENT","sensorType":"temp","val":"70.5"}',
        b'{"category":"EQUIPMENT","sensorType":5,"val":70.5}',
        b'{"category":"EQUIPMENT","sensorType":"TEMP","val":70.5,"zoneId":7,"equipId":true}',
        b'{"category":"EQUIPMENT","sensorType":"temp","val":1.0E300,"zoneId":{},"equipId":[1]}',
        b'{"category":"equipment","sensorType":"temp","val":81,"val":70}',
    ]
    g = _run(spark, p)
    assert g["0"]["label_error"] == "invalid_value" and g["0"]["val"] is None
    assert g["1"]["label_error"] == "unknown_type" and g["1"]["sensor_type"] is None
    assert g["2"]["faulty"] == 0 and g["2"]["zone_id"] == "7" and g["2"]["equip_id"] == "true"
    assert g["3"]["faulty"] == 1 and g["3"]["zone_id"] == "" and g["3"]["equip_id"] == ""
    # a repeated key counts with its last value
    assert g["4"]["val"] == 70.0 and g["4"]["faulty"] == 0 and g["4"]["topic"] == "equipment"


def test_time_coercion(spark):
    p = [
        b'{"utc_ingestion_time":1704121199999}',
        b'{"utc_ingestion_time":"1704121199999"}',
        b'{"utc_ingestion_time":"1704121199999.0"}',
        b'{"utc_ingestion_time":1704121199999.7}',
        b'{"utc_ingestion_time":null}',
        b'{"utc_ingestion_time":"abc"}',
        b'{"utc_ingestion_time":true}',
        b'{"timezone":"UTC"}',
        b'{"utc_ingestion_time":99999999999999999}',
    ]
    g = _run(spark, p)
    for k in "0123":
        assert g[k]["utc_ms"] == 1704121199999 and g[k]["time"] == "2024-01-01T23:59:59.999000"
    assert g["4"]["utc_ms"] == 0 and g["4"]["time"] == "1970-01-01T09:00:00.000000"
    assert g["5"]["utc_ms"] == 0 and g["6"]["utc_ms"] == 1
    assert g["7"]["has_utc"] is False and g["7"]["time"] == "2024-01-02T00:00:02.000000"
    # outside the years Spark can hold: the arrival clock is used
    assert g["8"]["time"] == "2024-01-02T00:00:02.000000"


def test_invalid_utf8_is_replaced(spark):
    g = _run(spark, [b'{"location":"\xe9t\xe9"}'])
    assert g["0"]["value"] == '{"location":"�t�"}'
    assert g["0"]["is_object"]


def test_non_objects_route_to_error_topic(spark):
    g = _run(spark, [b"{bad", b"[1]", b"null", b"", b'{"category":""}', b'{"category":3}', b'{"category":"a b"}'])
    assert [g[str(i)]["topic"] for i in range(4)] == ["sensor.error_topic"] * 4
    assert g["0"]["out_value"] == "{bad"
    assert g["4"]["topic"] == "sensor.unknown_category_topic"
    assert g["5"]["topic"] == "3"
    # a category the broker would reject is published to the error topic
    assert g["6"]["raw_topic"] == "a b" and g["6"]["topic"] == "sensor.error_topic"
    assert all(g[str(i)]["label_error"] is None for i in range(4))
