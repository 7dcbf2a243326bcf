"""Repairs of quarantined messages, and equipment that fails together, on small made-up inputs."""

import datetime as dt
import json
from itertools import combinations

import pytest

from plantstream.plans import context, quarantine
from plantstream.sources.records import SHARD_RECORD_SCHEMA

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, texts):
    rows = [(f"{n:04d}", "s", "k", START + dt.timedelta(minutes=minute), bytearray(text.encode())) for n, (minute, text) in enumerate(texts)]
    spark.createDataFrame([rows[0], *rows], SHARD_RECORD_SCHEMA).repartition(3).write.parquet(f"{folder}/shard_records.parquet")


def _reading(val, kind="temp", **more):
    return json.dumps({"category": "EQUIPMENT", "sensorType": kind, "val": val, **more})


# Deliberately odd messages, made up for this test, each with the reason that stays and the value that is published.
MESSAGES = [
    (_reading("70.5"), None, 70.5), (_reading(" -1e2\n"), None, -100), (_reading("NaN"), "invalid_value", None),
    (_reading(""), "invalid_value", None), (_reading("12,5"), "invalid_value", None), (_reading("07"), "invalid_value", None),
    (_reading("7", None), "unknown_type", None), (f"[{_reading(70)}]", None, 70), (f"\ufeff [ {_reading('90')} ]\n", None, 90),
    (f"[{_reading(70)},{_reading(70)}]", "not_object", None), (f"[[{_reading(70)}]]", "not_object", None), ("[]", "not_object", None),
    (f"[\ufeff{_reading(70)}]", "not_object", None), ("broken", "not_object", None), ("", "not_object", None),
]


def test_only_badly_written_messages_are_mended(spark, scratch):
    _land(spark, scratch, [(0, text) for text, _, _ in MESSAGES] + [(0, _reading(70))])
    rows = quarantine.reprocess_quarantine(spark, scratch).collect()
    assert len(rows) == len(MESSAGES) + 1
    got = {int(r.sequence_number): (r.reason, r.value and json.loads(r.value)["val"]) for r in rows}
    assert got == {n: (reason, val) for n, (_, reason, val) in enumerate(MESSAGES)}
    first = next(r for r in rows if r.sequence_number == "0000")
    assert first.topic == "EQUIPMENT" and json.loads(first.value)["faulty"] == 0 and json.loads(first.value)["time"].startswith("2024-03-01")


def test_a_rerun_publishes_nothing_twice(spark, scratch):
    _land(spark, scratch, [(0, text) for text, _, _ in MESSAGES])
    held = quarantine.invalid_reading_quarantine(spark, scratch)
    for _ in range(2):
        quarantine.reprocess(held, f"{scratch}/out")
        assert spark.read.parquet(f"{scratch}/out/topics").count() == 5
        assert spark.read.parquet(f"{scratch}/out/quarantine").count() == len(MESSAGES) - 4


def test_equipment_that_fails_together(spark, scratch):
    # Slots of ten minutes; temp is faulty at 99.  The id "E" sorts before "a", and zones "" and null don't count.
    seen = {0: {"a": 99, "b": 99, "E": 70}, 1: {"a": 70, "b": 70}, 2: {"a": 99, "b": 70, "E": 99}, 3: {"b": 99}, 4: {"a": 70, "b": 99}}
    texts = [(10 * slot + extra, _reading(val if extra == 9 else 70, zoneId="z", equipId=e)) for slot, by in seen.items() for e, val in by.items() for extra in (0, 9)]
    texts += [(0, _reading(99, zoneId=zone, equipId=e)) for zone in ("", None) for e in "ab"]
    _land(spark, scratch, texts)
    want = {}
    for a, b in combinations(["E", "a", "b"], 2):
        both = [(by[a] == 99, by[b] == 99) for by in seen.values() if a in by and b in by]
        fails = sum(x for x, _ in both), sum(y for _, y in both)
        together = sum(x and y for x, y in both)
        want["z", a, b] = (len(both), *fails, together, pytest.approx(together * len(both) / (fails[0] * fails[1])) if all(fails) else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in context.co_failing_equipment(spark, scratch).collect()}
    assert got == want
