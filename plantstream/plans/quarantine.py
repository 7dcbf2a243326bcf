"""Mends quarantined messages whose only fault is how they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..operators import messages as M
from ..session import job_dir
from ..sinks.archive import path_exists
from .archive import invalid_reading_quarantine

RECORD = ["shard_id", "sequence_number"]
# JSON white space, and exactly one JSON number inside it.
SPACE = r"[ \t\n\r]*"
NUMBER = rf"^{SPACE}(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?){SPACE}$"
# The inside of a JSON array after an optional byte-order mark, which can't stand inside the array itself.
ARRAY = rf"(?s)^\uFEFF?{SPACE}\[((?!\uFEFF).*)\]{SPACE}$"


def mend_messages(quarantined: DataFrame) -> DataFrame:
    """Each quarantined row with what it becomes after two repairs.

    An array that holds just one object becomes that object, and a ``val``
    that is a string with just one JSON number becomes that number.  Then the
    message is judged anew: ``reason`` says why it still can't be labelled,
    and if it can, ``topic`` and ``value`` hold what is published.
    """
    inside = F.regexp_extract("raw", ARRAY, 1)
    # An array of anything else stays no object, whatever its inside is.
    parsed = M.parse_messages(quarantined.withColumn("text", F.when(inside != "", inside).otherwise(F.col("raw"))), "text")
    written = J.as_string(J.field(F.col("doc"), "val"))
    number = F.when(written.rlike(NUMBER), F.try_parse_json(F.regexp_extract(written, NUMBER, 1)))
    mended = J.computed_once(parsed, {"number": number})
    mended = mended.withColumn("val", F.coalesce("val", J.as_double(F.col("number"))))
    judged = M.route_topic(M.label_readings(M.validate_readings(M.localize_time(mended))))
    judged = M.labelled_value(judged, "text", replace={"val": F.col("number")})
    reason = F.when(~F.col("is_object"), "not_object").otherwise(F.col("label_error"))
    sound = lambda c: F.when(reason.isNull(), F.col(c))
    return judged.select(*RECORD, "arrival_ts", "raw", reason.alias("reason"), sound("topic").alias("topic"), sound("out_value").alias("value"))


def append_new(rows: DataFrame, path: str, partition: list[str]) -> None:
    """Append the rows of records that the table at ``path`` doesn't hold yet, so that a rerun adds nothing."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select(*RECORD).distinct(), RECORD, "left_anti")
    rows.write.mode("append").partitionBy(*partition).parquet(path)


def reprocess(quarantined: DataFrame, root: str) -> DataFrame:
    """Mend a quarantine: sound messages go to ``root``/topics, the others to ``root``/quarantine with text and reason."""
    spark = quarantined.sparkSession
    out = job_dir(spark, "mended")
    mend_messages(quarantined).write.parquet(out)
    mended = spark.read.parquet(out)
    append_new(mended.where("reason is null").select(*RECORD, "topic", "value"), f"{root}/topics", ["topic"])
    append_new(mended.where("reason is not null").select(*RECORD, "arrival_ts", "raw", "reason"), f"{root}/quarantine", ["reason"])
    return mended.select(*RECORD, "reason", "topic", "value")


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every quarantined message after repair: labelled and published, or kept with its reason."""
    return reprocess(invalid_reading_quarantine(spark, folder), job_dir(spark, "reprocess_quarantine"))
