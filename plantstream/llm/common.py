"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..session import configure, job_dir, table_path, write_step

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A landed table, in a session set up for this library."""
    configure(spark)
    return spark.read.parquet(table_path(folder, table))


def _nullable(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_nullable(kind.elementType), True)
    return kind


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps start from the files, so a lost executor repeats only the
    step at hand, and values such as partition numbers can't change on a rerun.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    write_step(df, path)
    return spark.read.schema(_nullable(df.schema)).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name in taken:
        name = f"_{name}"
    return name


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_identity(text: Column) -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(text)


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, text_key), each once, with their own columns."""
    key, order = free_name(docs, "text_key"), free_name(docs, "row")
    names = docs.columns
    left = docs.withColumn(key, text_identity(quoted(text_col)))
    right = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text")).distinct()
    joined = left.join(right, quoted(id_col).eqNullSafe(F.col("_kept_id"))
                       & (quoted(key) == F.col("_kept_text")), "left_semi")
    same = Window.partitionBy(quoted(id_col), quoted(key)).orderBy(quoted(id_col))
    return (joined.withColumn(order, F.row_number().over(same)).where(quoted(order) == 1)
            .select(*[quoted(c) for c in names]))


def byte_table(values: DataFrame, size: int) -> bytes:
    """The column ``value`` (0 to 127) by ``place`` (0 to size - 1) as one byte string; 0 where no row is.

    Rows of one place are joined by a bitwise or.
    """
    blank = values.sparkSession.range(size).select(F.col("id").alias("place"), F.lit(0).alias("value"))
    filled = values.select(F.col("place").cast("long"), F.col("value").cast("int")).union(blank)
    by_place = filled.groupBy("place").agg(F.bit_or("value").alias("value"))
    digits = F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))),
                         lambda x: F.lpad(F.hex(x["value"]), 2, "0"))
    return bytes(by_place.agg(F.unhex(F.array_join(digits, "")).alias("bytes")).first()["bytes"])


def byte_at(table: bytes, place: Column) -> Column:
    """The value that :func:`byte_table` put at ``place``."""
    return F.ascii(F.substring(F.lit(table), (place + 1).cast("int"), 1).cast("string"))
