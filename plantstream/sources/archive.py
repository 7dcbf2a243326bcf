"""The hourly equipment archive: JSON-lines files under
``EQUIPMENT/date=<Seoul date>/zone_id=<zone>/equip_id=<equipment>/equip-*.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

ARCHIVE_LINE_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines landed as a table (file_path, line_no, line)."""
    return spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(path)


def split_dir(lines: DataFrame) -> DataFrame:
    """Add dir, archive_date, zone_id and equip_id parsed from ``file_path`` as text."""
    d = F.regexp_replace(F.col("file_path"), "/[^/]*$", "")
    return (lines.withColumn("dir", d)
            .withColumn("archive_date", F.regexp_extract(d, "(?:^|/)date=([^/]*)", 1))
            .withColumn("zone_id", F.regexp_extract(d, "(?:^|/)zone_id=([^/]*)", 1))
            .withColumn("equip_id", F.regexp_extract(d, "(?:^|/)equip_id=([^/]*)", 1)))
