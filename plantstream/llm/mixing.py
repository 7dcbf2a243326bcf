"""Mixes sources to target weights by capped water-filling.

Every source has a weight and may be repeated a limited number of times.
Sources whose share would need more repetitions are held at that limit, and
what they leave is shared among the others by weight, until no source is
above its limit.  A source then takes each document a whole number of times,
and once more for the documents first in a seeded order, until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import WORD_PATTERN, free_name, quoted, read_table, written

# Slices of the seeded order in which a source's last repetition is first searched.
ORDER_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to sources (source, size, weight), whose sizes it shares out.

    A few sums over the sources come back in each round; as the water level
    only rises, a source once held at its limit stays there.
    """
    limit, level, before = F.col("size") * float(max_epochs), 0.0, -1.0
    while level > before:
        full = F.col("weight") * level >= limit
        row = sources.agg(F.sum("size").alias("all"), F.sum(F.when(full, limit).otherwise(0.0)).alias("held"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("free")).first()
        before = level
        if row["free"]:
            level = max(level, (row["all"] - row["held"]) / row["free"])
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def _order(seed: int, doc_id: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def _plan(sizes: DataFrame, weights: DataFrame | None, max_epochs: float, cycle: tuple[float, ...]) -> DataFrame:
    """Per source: size, target, whole repetitions and where in the order the extra one ends."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        by_name = Window.orderBy(F.col("source").asc_nulls_last())
        turn = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                            ((F.row_number().over(by_name) - 1) % len(cycle) + 1).cast("int"))
        sources = sources.withColumn("weight", turn)
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        sources = (sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left")
                   .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    filled = water_fill(written(sources, "mix-sources"), max_epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    filled = written(filled.withColumn("whole", whole.cast("long"))
                     .withColumn("extra", F.col("target") - F.col("whole") * F.col("size")), "mix-targets")

    # First the slice of the order in which the extra repetition ends, then the document within it.
    cut = F.shiftright("order", 64 - ORDER_BITS)
    slices = sizes.groupBy("source", cut.alias("slice")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    wanted = filled.select(F.col("source").alias("s"), "extra")
    last = (slices.join(wanted, F.col("source").eqNullSafe(F.col("s")))
            .where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("words")))
            .select("s", "slice", "before", "extra"))
    inside = sizes.join(last, F.col("source").eqNullSafe(F.col("s")) & (cut == F.col("slice")))
    running = Window.partitionBy("s").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    so_far = F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0))
    taken = (inside.withColumn("fits", so_far + F.col("size") / 2 <= F.col("extra"))
             .groupBy("s", "slice").agg(F.max(F.when(F.col("fits"), F.col("order"))).alias("until")))
    start = F.shiftleft("slice", 64 - ORDER_BITS)
    none = F.lit(-(1 << 63)).cast("long")
    until = F.coalesce("until", F.when(start > none, start - 1))
    ends = taken.select("s", until.alias("until"))
    plan = filled.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("plan_source"), F.col("size").alias("source_size"), "target", "whole", "until")
    return written(plan, "mix-plan")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return written(docs.select(quoted(id_col).alias("doc_id"), quoted(source_col).alias("source"),
                               word_count(quoted(text_col)).alias("size"),
                               _order(seed, quoted(id_col), quoted(text_col)).alias("order")), "mix-sizes")


def _copies(order: Column) -> Column:
    return F.col("whole") + F.when(order <= F.col("until"), 1).otherwise(0)


def mix_sizes(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 7,
              cycle: tuple[float, ...] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each row of ``docs``, repeats counted.

    ``weights`` (source, weight) names the shares; a source it leaves out
    gets none.  Without it, the sources in the order of their names, null
    last, weigh ``cycle`` in turn.  The targets add up to the size of all
    documents.  A null text has no words; a null source is a source like any
    other; rows that repeat id and text are taken equally often.  A source's
    words miss its target by at most its longest document.  The same seed
    gives the same mix.

    Columns: doc_id, size, source_size, target, taken and copies.
    """
    sizes = _sizes(docs, id_col, text_col, source_col, seed)
    plan = _plan(sizes, weights, max_epochs, cycle)
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    copies = _copies(F.col("order")).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                         copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 7,
                  cycle: tuple[float, ...] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it, with its own columns."""
    plan = _plan(_sizes(docs, id_col, text_col, source_col, seed), weights, max_epochs, cycle)
    plan = plan.withColumnsRenamed({c: free_name(docs, c) for c in plan.columns})
    name = {c: free_name(docs, c) for c in ("plan_source", "whole", "until")}
    copies = quoted(name["whole"]) + F.when(
        _order(seed, quoted(id_col), quoted(text_col)) <= quoted(name["until"]), 1).otherwise(0)
    return (docs.join(plan, quoted(source_col).eqNullSafe(quoted(name["plan_source"])))
            .withColumn(free_name(docs, "copy"), F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*[quoted(c) for c in docs.columns]))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of ``documents`` by source takes of each document."""
    return mix_sizes(read_table(spark, folder, "documents"))
