"""Strict JSON handling on Spark's Variant type.

Messages have an open schema: fields are looked up by name, unknown fields
pass through untouched and each field's JSON type matters (a sensor type
must be a JSON string, a value a JSON number).  Spark's ``try_parse_json``
gives a Variant that keeps the JSON type of every value, and the helpers below
turn it into typed columns with those strict tests.  Everything is a built-in
expression, so parsing stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Instants Spark timestamps can hold: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59.999Z
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subpart becomes one U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later steps read instead of computing again.

    Filters on a plain projection are pushed below it, and with them a copy
    of every expression they mention, such as a whole JSON parse.  They stop
    at a generator, so the values come out of one that makes one row each.
    The generator itself only unpacks them: code inside it becomes one method,
    soon too long for the JVM to compile.
    """
    kept = df.drop(*columns)
    made = kept.withColumn("_computed", F.struct(*[c.alias(name) for name, c in columns.items()]))
    return made.select("*", F.inline(F.array("_computed"))).drop("_computed")


def with_object(df: DataFrame, text: Column, out: str = "doc") -> DataFrame:
    """Add the Variant of the JSON object ``text`` holds, or null, as column ``out``.

    Accepts exactly one JSON object with JSON white space around it and one
    optional leading byte-order mark.  The text is wrapped in brackets before
    parsing because the parser stops after the first value and would
    otherwise accept trailing garbage; the wrapped parse rejects anything
    after the object except a closing bracket, and a second parse inside an
    object wrapper (run only when the text has a ``]``) rejects that case.
    """
    body = F.regexp_replace(text, "^\\uFEFF", "")
    closed = F.when(F.instr(body, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}"))).isNotNull()
    )
    parsed = computed_once(df, {"_wrapped": F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "_closed": closed})
    wrapped = F.col("_wrapped")
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    only_one = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = F.ltrim(body, F.lit(" \t\r\n")).startswith("{")
    found = F.when(wrapped.isNotNull() & only_one & is_object & F.col("_closed"), first)
    return computed_once(parsed, {out: found}).drop("_wrapped", "_closed")


def fields(doc: Column, names: list[str]) -> Column:
    """The Variant values of several top-level keys, looked up together, as one struct."""
    return doc.try_cast("struct<" + ", ".join(f"`{name}`: variant" for name in names) + ">")


def field(doc: Column, name: str) -> Column:
    """The Variant value of top-level key ``name``; SQL null when absent."""
    return F.try_variant_get(doc, f"$['{name}']", "variant")


def json_type(value: Column) -> Column:
    """JSON type name: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def as_text(value: Column) -> Column:
    """Text of an id-like field: strings as they are, numbers and booleans as
    their JSON spelling, objects and arrays as "", JSON null or absent as null."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(""))
        .otherwise(value.try_cast("string"))
    )


def as_string(value: Column) -> Column:
    """The value only when it is a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_number(value: Column) -> Column:
    t = F.schema_of_variant(value)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def as_double(value: Column) -> Column:
    """The value as a double only when it is a JSON number ("12.5" is not)."""
    return F.when(is_number(value), value.try_cast("double"))


def as_int(value: Column) -> Column:
    """The value when it is a JSON integer that fits an int, else null."""
    t = F.schema_of_variant(value)
    return F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), value.try_cast("int"))


def as_epoch_ms(value: Column) -> Column:
    """Coerce a timestamp field to epoch milliseconds the lenient way devices need.

    Absent gives null.  A number is truncated toward zero (saturating at the
    long range); a string holding a decimal number gives its truncated value,
    any other string 0; JSON null 0; true 1 and false 0; objects and arrays 0.
    """
    t = F.schema_of_variant(value)
    number = F.coalesce(
        value.try_cast("bigint"),
        F.when(value.try_cast("double") > 0, F.lit(9223372036854775807)).otherwise(
            F.lit(-9223372036854775807 - 1)
        ),
    )
    text = value.try_cast("string")
    text_number = F.when(
        text.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"),
        F.coalesce(
            F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
            F.when(text.startswith("-"), F.lit(-9223372036854775807 - 1)).otherwise(
                F.lit(9223372036854775807)
            ),
        ),
    ).otherwise(F.lit(0).cast("bigint"))
    return (
        F.when(value.isNull(), F.lit(None).cast("bigint"))
        .when(is_number(value), number)
        .when(t == "STRING", text_number)
        .when(t == "BOOLEAN", F.when(value.try_cast("boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def is_usable_time(value: Column) -> Column:
    """A present time field that is a JSON number or a string holding a decimal number."""
    text = value.try_cast("string")
    return is_number(value) | (
        (F.schema_of_variant(value) == "STRING") & text.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$")
    )
