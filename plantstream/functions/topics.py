"""Topic names: routing targets and MQTT topic-filter matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_TOPIC = "sensor.error_topic"
UNKNOWN_CATEGORY_TOPIC = "sensor.unknown_category_topic"

# Names a Kafka broker accepts: 1 to 249 of letters, digits, '.', '_', '-',
# and neither '.' nor '..'.
_LEGAL_TOPIC = r"^[A-Za-z0-9._-]{1,249}\z"


def legal_topic(topic: Column) -> Column:
    """``topic`` when the broker would accept it, else the error topic."""
    ok = topic.rlike(_LEGAL_TOPIC) & ~topic.isin(".", "..")
    return F.when(ok, topic).otherwise(F.lit(ERROR_TOPIC))


def filter_is_valid(topic_filter: Column) -> Column:
    """MQTT filter syntax: non-empty, wildcards fill whole levels, '#' only last."""
    levels = F.split(topic_filter, "/", -1)
    n = F.size(levels)
    bad_level = F.exists(
        levels,
        lambda lv: (F.instr(lv, "+") > 0) & (lv != "+") | (F.instr(lv, "#") > 0) & (lv != "#"),
    )
    hash_not_last = F.exists(
        F.slice(levels, 1, F.greatest(n - 1, F.lit(1))), lambda lv: lv == "#"
    ) & (n > 1)
    return (F.length(topic_filter) > 0) & ~bad_level & ~hash_not_last


def filter_to_regex(topic_filter: str) -> str:
    """Java regular expression equivalent to a valid MQTT topic filter.

    '+' matches one whole level (possibly empty), a final '#' matches the
    parent level itself and any number of further levels, and topics starting
    with '$' match no filter that starts with a wildcard.
    """
    levels = topic_filter.split("/")
    parts: list[str] = []
    regex = None
    for i, level in enumerate(levels):
        if level == "#" and i == len(levels) - 1:
            regex = "^" + "/".join(parts) + "(/.*)?\\z" if parts else "^.*\\z"
            break
        parts.append("[^/]*" if level == "+" else _quote(level))
    if regex is None:
        regex = "^" + "/".join(parts) + "\\z"
    if levels[0] in ("+", "#"):
        regex = "^(?!\\$)" + regex[1:]
    return "(?s)" + regex  # a level may hold line breaks


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "_" else c for c in text)


def topic_matches(topic: Column, topic_filter: Column) -> Column:
    """Whether ``topic`` matches the MQTT ``topic_filter`` (both columns).

    Level by level: equal text, or '+' for any one level; a final '#' also
    matches when the topic has no further level.  '$' topics never match a
    filter whose first level is a wildcard.  Invalid filters match nothing.
    """
    t = F.split(topic, "/", -1)
    f = F.split(topic_filter, "/", -1)
    nt, nf = F.size(t), F.size(f)
    ends_hash = F.element_at(f, -1) == "#"
    prefix_len = F.when(ends_hash, nf - 1).otherwise(nf)
    length_ok = F.when(ends_hash, nt >= prefix_len).otherwise(nt == nf)
    pairs = F.arrays_zip(F.slice(t, 1, F.greatest(prefix_len, F.lit(1))),
                         F.slice(f, 1, F.greatest(prefix_len, F.lit(1))))
    levels_ok = F.when(prefix_len == 0, F.lit(True)).otherwise(
        F.forall(pairs, lambda p: (p["1"] == "+") | (p["0"] == p["1"]))
    )
    dollar_ok = ~(topic.startswith("$") & F.element_at(f, 1).isin("+", "#"))
    return filter_is_valid(topic_filter) & length_ok & levels_ok & dollar_ok
