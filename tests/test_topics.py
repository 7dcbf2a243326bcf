"""MQTT topic-filter matching against a direct level-by-level reference."""

from pyspark.sql import functions as F

from plantstream.functions.topics import filter_to_regex, topic_matches
from plantstream.plans.mqtt import match_topics

FILTERS = ["sensor/#", "sensor/+/temp", "sensor/+/+/temp", "#", "+/#", "+", "sensor", "sensor/#/temp",
           "sensor/te+mp", "", "Sensor/#", "sensor/+/#", "wearable/+/+/+", "sensor/ Z1/temp", "$SYS/#"]
TOPICS = ["sensor/Z1/temp", "sensor/Z1/E1/temp", "sensor", "sensor/", "/sensor", "sensor//temp",
          "$SYS/broker", "wearable/Z1/HB1/spo2", "Sensor/Z1/temp", "sensor/ Z1/temp", "x"]


def reference_match(topic: str, flt: str) -> bool:
    if not flt:
        return False
    f = flt.split("/")
    for i, lv in enumerate(f):
        if ("+" in lv and lv != "+") or ("#" in lv and (lv != "#" or i != len(f) - 1)):
            return False
    if topic.startswith("$") and f[0] in ("+", "#"):
        return False
    t = topic.split("/")
    if f[-1] == "#":
        pre = f[:-1]
        return len(t) >= len(pre) and all(a == "+" or a == b for a, b in zip(pre, t))
    return len(t) == len(f) and all(a == "+" or a == b for a, b in zip(f, t))


def test_column_matching(spark):
    pairs = [(t, f) for t in TOPICS for f in FILTERS]
    df = spark.createDataFrame(pairs, "topic string, topic_filter string")
    got = {(r[0], r[1]): r[2] for r in df.select("topic", "topic_filter",
                                                  topic_matches(F.col("topic"), F.col("topic_filter"))).collect()}
    for t, f in pairs:
        assert got[(t, f)] == reference_match(t, f), (t, f)


def is_valid(flt: str) -> bool:
    f = flt.split("/")
    return bool(flt) and all(not (("+" in lv and lv != "+") or ("#" in lv and (lv != "#" or i != len(f) - 1)))
                             for i, lv in enumerate(f))


def test_regex_matching(spark):
    valid = [f for f in FILTERS if is_valid(f)]
    df = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    for f in valid:
        got = {r[0] for r in df.where(F.col("topic").rlike(filter_to_regex(f))).collect()}
        assert got == {t for t in TOPICS if reference_match(t, f)}, f


def test_layout_join_equals_all_pairs(spark):
    subs = spark.createDataFrame(list(enumerate(FILTERS)), "sub_id long, topic_filter string")
    topics = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    got = {(r["topic"], r["topic_filter"]) for r in match_topics(topics, subs).collect()}
    assert got == {(t, f) for t in TOPICS for f in FILTERS if reference_match(t, f)}
