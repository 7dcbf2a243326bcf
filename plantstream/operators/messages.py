"""Parse, stamp, label, route and serialize sensor messages.

Each step adds typed columns to a DataFrame that carries the decoded text in
``value`` (see :mod:`plantstream.sources.records`).  The JSON text is parsed
exactly once into a Variant column ``doc``; all later steps read the typed
columns, and :func:`labelled_value` serializes ``doc`` once with the labels
patched in.  Nothing here shuffles, so the whole chain runs in one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clock
from ..functions import json_fields as J
from ..functions.rules import DEFAULT_RULES, KNOWN_CATEGORIES, Rules
from ..functions.rules import environment_level, equipment_faulty, wearable_level
from ..functions.topics import ERROR_TOPIC, UNKNOWN_CATEGORY_TOPIC, legal_topic

# Text-like fields: strings as written, numbers and booleans spelled out.
TEXT_FIELDS = {
    "category": "category",
    "zone_id": "zoneId",
    "equip_id": "equipId",
    "worker_id": "workerId",
    "device_id": "deviceId",
}


def parse_messages(df: DataFrame, text: str = "value") -> DataFrame:
    """Parse ``text`` once and extract the typed fields the rules rely on.

    Adds ``doc`` (Variant object or null), ``is_object``, ``category``,
    ``sensor_type`` (JSON strings only), ``val`` (JSON numbers only),
    ``zone_id``, ``equip_id``, ``worker_id``, ``device_id``, ``has_utc`` and
    ``utc_ms`` (epoch milliseconds, coerced leniently).  Filters on these
    columns read them and don't repeat the parse.
    """
    doc = F.col("doc")
    keys = ["sensorType", "val", "utc_ingestion_time", *TEXT_FIELDS.values()]
    parsed = J.with_object(df, F.col(text)).withColumn("_fields", J.fields(doc, keys))
    read = lambda key: F.col("_fields")[key]
    utc = read("utc_ingestion_time")
    cols = {
        "is_object": doc.isNotNull(),
        "sensor_type": J.as_string(read("sensorType")),
        "val": J.as_double(read("val")),
        "has_utc": F.when(doc.isNotNull(), utc.isNotNull()),
        "utc_ms": J.as_epoch_ms(utc),
        "utc_usable": J.is_usable_time(utc),
    }
    for name, key in TEXT_FIELDS.items():
        cols[name] = J.as_text(read(key))
    return J.computed_once(parsed, cols).drop("_fields")


def localize_time(df: DataFrame, clock_col: str = "arrival_ts",
                  zone: str = clock.PLANT_TIME_ZONE) -> DataFrame:
    """Add ``event_ts`` (payload time, else ``clock_col``), ``time`` (wall-clock
    text in ``zone``) and ``kst_date`` (its calendar date)."""
    ev = clock.event_time(F.coalesce(F.col("has_utc"), F.lit(False)), F.col("utc_ms"), F.col(clock_col))
    return (df.withColumn("event_ts", ev)
            .withColumn("time", clock.local_wall_clock(F.col("event_ts"), zone))
            .withColumn("kst_date", clock.local_date(F.col("event_ts"), zone)))


def category_is(name: str) -> Column:
    """Category equals ``name`` ignoring case, not trimmed (false for null)."""
    return F.coalesce(F.upper(F.col("category")) == F.lit(name.upper()), F.lit(False))


def known_category() -> Column:
    """Category is one of the three known names ignoring case (false for null)."""
    return F.coalesce(F.upper(F.col("category")).isin(*KNOWN_CATEGORIES), F.lit(False))


def validate_readings(df: DataFrame) -> DataFrame:
    """Add ``label_error`` for known-category readings whose sensor type is not
    a string (``unknown_type``) or whose value is not a number (``invalid_value``)."""
    err = (F.when(~known_category(), F.lit(None).cast("string"))
           .when(F.col("sensor_type").isNull(), F.lit("unknown_type"))
           .when(F.col("val").isNull(), F.lit("invalid_value")))
    return df.withColumn("label_error", err)


def label_readings(df: DataFrame, rules: Rules = DEFAULT_RULES,
                   heart_rate_rule: bool = True) -> DataFrame:
    """Add ``danger_level`` (environment and wearable) and ``faulty`` (equipment).

    Expects :func:`validate_readings`.  Rows with a label error, or outside
    the rule's category, get null.
    """
    s = F.lower(F.col("sensor_type"))
    v = F.col("val")
    valid = F.col("label_error").isNull()
    danger = (F.when(valid & category_is("ENVIRONMENT"), environment_level(s, v, rules))
              .when(valid & category_is("WEARABLE"), wearable_level(s, v, rules, heart_rate_rule)))
    faulty = F.when(valid & category_is("EQUIPMENT"), equipment_faulty(s, v, rules))
    return df.withColumn("danger_level", danger.cast("int")).withColumn("faulty", faulty.cast("int"))


def route_topic(df: DataFrame) -> DataFrame:
    """Add ``raw_topic`` (category verbatim, unknown-category or error topic)
    and ``topic`` (the same after the broker's topic-name check)."""
    raw = (F.when(~F.col("is_object"), F.lit(ERROR_TOPIC))
           .otherwise(F.coalesce(F.nullif(F.col("category"), F.lit("")), F.lit(UNKNOWN_CATEGORY_TOPIC))))
    return df.withColumn("raw_topic", raw).withColumn("topic", legal_topic(F.col("raw_topic")))


def labelled_value(df: DataFrame, text: str = "value", out: str = "out_value",
                   replace: dict[str, Column] | None = None) -> DataFrame:
    """Serialize each object with its labels: ``time`` set, ``utc_ingestion_time``
    and ``timezone`` removed when the payload had a time, ``dangerLevel`` and
    ``faulty`` written where a rule produced them; every other field kept.
    ``replace`` gives further fields new JSON values, where these aren't null.
    Non-objects keep their text unchanged."""
    drop_time = F.coalesce(F.col("has_utc"), F.lit(False))
    removed = lambda k: (k == "time") | (drop_time & k.isin("utc_ingestion_time", "timezone"))
    body = _with_fields({"time": F.col("time").cast("variant"), **_labels(), **(replace or {})}, removed)
    return df.withColumn(out, F.when(F.col("is_object"), body).otherwise(F.col(text)))


def _labels() -> dict[str, Column]:
    """The label fields as JSON values; null where no rule gives one."""
    danger = F.coalesce(F.col("label_error").cast("variant"), F.col("danger_level").cast("variant"))
    return {"dangerLevel": danger, "faulty": F.col("faulty").cast("variant")}


def _with_fields(new: dict[str, Column], removed: Callable[[Column], Column] = lambda k: F.lit(False)) -> Column:
    """The object ``doc`` as JSON text with the ``new`` fields that aren't null, and without the ``removed`` ones."""
    def kept(k: Column, _v: Column) -> Column:
        replaced = removed(k)
        for name, value in new.items():
            replaced = replaced | ((k == name) & value.isNotNull())
        return ~replaced

    patch = F.map_filter(F.create_map(*[x for name, value in new.items() for x in (F.lit(name), value)]), lambda _k, v: v.isNotNull())
    return F.to_json(F.map_concat(F.map_filter(F.col("doc").try_cast("map<string,variant>"), kept), patch))


def relabelled_value(df: DataFrame, out: str = "value") -> DataFrame:
    """Serialize each object ``doc`` with its labels, all other fields as they are.

    Labels replace stored ones; where no rule gives a label, the stored one
    stays.  Adds ``changed``: whether a label differs from the stored one as a
    JSON value, so that 1 and 1.0 are the same.
    """
    def differs(name: str, value: Column) -> Column:
        old = J.field(F.col("doc"), name)
        numbers = J.as_double(old).eqNullSafe(J.as_double(value)) & J.is_number(old)
        same = F.when(J.is_number(value), numbers).otherwise(J.as_string(old).eqNullSafe(J.as_string(value)))
        return value.isNotNull() & ~F.coalesce(same, F.lit(False))

    labels = _labels()
    changed = differs("dangerLevel", labels["dangerLevel"]) | differs("faulty", labels["faulty"])
    return df.withColumn(out, _with_fields(labels)).withColumn("changed", changed)


def label_messages(df: DataFrame, rules: Rules = DEFAULT_RULES, heart_rate_rule: bool = True,
                   clock_col: str = "arrival_ts", zone: str = clock.PLANT_TIME_ZONE) -> DataFrame:
    """The whole row-level chain: parse, stamp time, validate, label, route."""
    df = parse_messages(df)
    df = localize_time(df, clock_col, zone)
    df = validate_readings(df)
    df = label_readings(df, rules, heart_rate_rule)
    return route_topic(df)


def normalized_id(c: Column) -> Column:
    """Archive key id: null or empty becomes ``unknown``; anything else kept whole."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown"))
