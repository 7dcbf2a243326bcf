"""Labelling rules as data, and the Spark expressions generated from them.

The thresholds are the plant's published safety and maintenance limits.  Every
comparison is on doubles, and the mix of strict and non-strict comparisons is
part of the rule: for example humidity 80 is already danger level 2, while a
current of 7 is level 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Environment danger levels per sensor type.  Each level lists its conditions
# as (operator, threshold); any one condition is enough.  Level 2 is tested
# before level 1, anything else is level 0.
ENVIRONMENT_LEVELS: dict[str, dict[int, list[tuple[str, float]]]] = {
    "temp": {2: [(">", 40.0), ("<", -35.0)], 1: [("<", 25.0), (">", 30.0)]},
    "humid": {2: [(">=", 80.0)], 1: [(">", 60.0)]},
    "vibration": {2: [(">", 7.1)], 1: [(">", 2.8)]},
    "current": {2: [(">", 30.0)], 1: [(">=", 7.0)]},
    "dust": {2: [(">", 150.0)], 1: [(">", 75.0)]},
    "voc": {2: [(">", 1000.0)], 1: [(">=", 300.0)]},
}

# Equipment normal operating ranges per sensor type: a reading strictly inside
# (low, high) is healthy (faulty 0); the bounds themselves are faulty.
EQUIPMENT_NORMAL_RANGES: dict[str, tuple[float, float]] = {
    "temp": (61.0, 81.0),
    "humid": (38.18, 61.86),
    "vibration": (0.88, 2.34),
    "pressure": (25.36, 46.12),
    "active_power": (14974.0, 91500.0),
    "reactive_power": (9771.0, 48265.0),
}

# Wearable heart-rate band in beats per minute: outside [low, high] is level 2.
HEART_RATE_SENSOR = "heartRate"
HEART_RATE_BAND: tuple[float, float] = (60.0, 140.0)

KNOWN_CATEGORIES = ("ENVIRONMENT", "EQUIPMENT", "WEARABLE")


@dataclass(frozen=True)
class Rules:
    """A complete rule set; pass a modified copy to relabel with other limits."""

    environment: dict = field(default_factory=lambda: ENVIRONMENT_LEVELS)
    equipment: dict = field(default_factory=lambda: EQUIPMENT_NORMAL_RANGES)
    heart_rate_sensor: str = HEART_RATE_SENSOR
    heart_rate_band: tuple = HEART_RATE_BAND


DEFAULT_RULES = Rules()


def _compare(value: Column, op: str, threshold: float) -> Column:
    t = F.lit(float(threshold))
    return {
        ">": value > t,
        ">=": value >= t,
        "<": value < t,
        "<=": value <= t,
    }[op]


def environment_level(sensor_lower: Column, value: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Danger level 0/1/2 of a valid environment reading.

    ``sensor_lower`` must already be lower-cased; unknown sensors get 0.
    """
    expr = None
    for sensor, levels in rules.environment.items():
        is_sensor = sensor_lower == F.lit(sensor)
        for level in sorted(levels, reverse=True):
            hit = None
            for op, threshold in levels[level]:
                c = _compare(value, op, threshold)
                hit = c if hit is None else (hit | c)
            cond = is_sensor & hit
            expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(0)).cast("int")


def equipment_faulty(sensor_lower: Column, value: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """1 outside the open normal range, 0 inside, null for unknown sensor types."""
    expr = None
    for sensor, (low, high) in rules.equipment.items():
        inside = (value > F.lit(float(low))) & (value < F.lit(float(high)))
        cond = sensor_lower == F.lit(sensor)
        outcome = F.when(inside, F.lit(0)).otherwise(F.lit(1))
        expr = F.when(cond, outcome) if expr is None else expr.when(cond, outcome)
    return expr.cast("int")


def wearable_level(sensor_lower: Column, value: Column, rules: Rules = DEFAULT_RULES,
                   heart_rate_rule: bool = True) -> Column:
    """Heart-rate danger level 0/2; null for other wearable sensors.

    With ``heart_rate_rule=False`` the sensor name is compared with its
    mixed-case spelling after lower-casing, which never matches; this
    reproduces the labelling of the original deployment, where valid wearable
    readings were never labelled.
    """
    low, high = rules.heart_rate_band
    name = rules.heart_rate_sensor.lower() if heart_rate_rule else rules.heart_rate_sensor
    outside = (value < F.lit(float(low))) | (value > F.lit(float(high)))
    return F.when(sensor_lower == F.lit(name), F.when(outside, F.lit(2)).otherwise(F.lit(0))).cast("int")


def thresholds(rules: Rules = DEFAULT_RULES) -> list[tuple[str, str, float]]:
    """Every (category, lower-cased sensor type, threshold) of the rule set."""
    out = []
    for sensor, levels in rules.environment.items():
        values = sorted({t for conds in levels.values() for _, t in conds})
        out += [("ENVIRONMENT", sensor, v) for v in values]
    for sensor, (low, high) in rules.equipment.items():
        out += [("EQUIPMENT", sensor, low), ("EQUIPMENT", sensor, high)]
    low, high = rules.heart_rate_band
    out += [("WEARABLE", rules.heart_rate_sensor.lower(), low),
            ("WEARABLE", rules.heart_rate_sensor.lower(), high)]
    return out
