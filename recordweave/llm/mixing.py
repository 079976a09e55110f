"""Mixing sources to target weights without sorting documents.

Every document has a fixed place between 0 and 2^60, a hash of its id and text.
A source's budget becomes a place on that line: documents before it are taken
once more than the others. The place is found from histograms. The first sums
the words of each source in 4096 cells, and each further one splits only the
cell in which the budget ends. Taking the mix is then a filter on the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.session import job_dir, materialize

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 12
LEVELS = 5


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line ends; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(doc_id: Column, text: Column) -> Column:
    """A document's place between 0 and 2^60, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - CELL_BITS * LEVELS)


def source_targets(totals: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    Sources by code point, null last, take the weights in turn and share the sum
    of all sizes. No target exceeds ``max_repeats`` times its source's size; what
    is above that is shared by weight among the others. Sources reach that limit
    in order of size per weight, and the final share per unit of weight is the
    greatest of the shares that remain after each of them.
    """
    everywhere = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    limited = totals.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight"))
    limited = limited.withColumn("most", F.col("source_size") * float(max_repeats))
    before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = limited.withColumn("share", left / weight_left)
    target = F.least(F.col("most"), F.max("share").over(everywhere) * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def _split_cell(sized: DataFrame, ends: DataFrame, level: int) -> DataFrame:
    """Narrow the cell in which each source's budget ends by CELL_BITS more bits."""
    down = CELL_BITS * (LEVELS - level)
    inside = sized.join(
        ends.select(F.col("source").alias("of"), "cell"),
        F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", down) == F.col("cell")),
    )
    part = F.shiftright("place", down - CELL_BITS).alias("part")
    sums = inside.groupBy("of", part).agg(F.sum("size").alias("size"))
    sums = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("of").orderBy("part")))
    crossing = (
        sums.join(ends.select(F.col("source").alias("own"), "budget"), F.col("of").eqNullSafe(F.col("own")))
        .groupBy("of")
        .agg(
            F.min(F.when(F.col("upto") > F.col("budget"), F.col("part"))).alias("part"),
            F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))).alias("passed"),
        )
    )
    beyond = F.when(F.col("of_rows").isNull(), F.col("cell")).otherwise(F.col("cell") + 1)
    return ends.join(crossing.withColumn("of_rows", F.lit(1)), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source",
        "source_size",
        "target",
        "repeats",
        (F.col("budget") - F.coalesce("passed", F.lit(0))).alias("budget"),
        F.coalesce("part", F.shiftleft(beyond, CELL_BITS)).alias("cell"),
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words and ``place`` of every document, stored without its text."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place(F.col("doc_id"), F.col("text")).alias("place"))
    return materialize(sized, job_dir(docs.sparkSession, "mix_sizes"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, repeats, end``.

    A document is taken ``repeats`` times, and once more if its place lies before
    ``end``. The words taken differ from the target by half a document at most.
    Documents equal in id and text have one place and are taken alike. A source
    without words has target 0; an empty table gives no rows.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ends = source_targets(totals, weights, max_repeats).withColumn("repeats", repeats.cast("long"))
    ends = ends.withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("cell", F.lit(0).cast("long"))
    for level in range(LEVELS):
        # Written, the one row per source has a known size, by which Spark chooses the joins.
        ends = _split_cell(sized, materialize(ends, job_dir(spark, "mix_ends")), level)
    ends = materialize(ends, job_dir(spark, "mix_ends"))
    last = sized.join(ends.select(F.col("source").alias("of"), "cell"), F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("cell")))
    last = last.groupBy("of").agg(F.sum("size").alias("last_size"))
    nearer = F.coalesce(2 * F.col("budget") >= F.col("last_size"), F.lit(False)).cast("long")
    plan = ends.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = plan.select("source", "source_size", "target", "repeats", (F.col("cell") + nearer).alias("end"))
    return materialize(plan, job_dir(spark, "mix_plan"))


def times_taken() -> Column:
    """How often a document with a ``place`` is taken under a plan's ``repeats`` and ``end``."""
    return F.col("repeats") + (F.col("place") < F.col("end")).cast("long")


def take_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of the mix with the columns of ``docs``, each as often as the plan takes it."""
    rows = docs.select(F.struct("*").alias("row"), place(F.col("doc_id"), F.col("text")).alias("place"))
    planned = rows.join(plan, F.col("row.source").eqNullSafe(F.col("source")))
    taken = planned.withColumn("times", times_taken()).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words the mix takes of it."""
    sized = sized_documents(docs)
    plan = plan_mix(sized).withColumnRenamed("source", "of")
    mixed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken"))
