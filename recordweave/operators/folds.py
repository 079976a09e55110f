"""Per-group results over ordered or unordered values, without collecting a whole group.

* :func:`majority` and :func:`most_frequent` reduce to counts per (group, value)
  first, which Spark combines map-side.
* :func:`max_nonadjacent_sum` splits each group into ordered ranges, folds each
  range into a 2x2 max-plus matrix and combines the matrices in order; the
  combination is associative, so it runs as a two-level tree.
* :func:`best_fill` first counts items per weight and keeps at most
  ``capacity // weight`` copies, so its fold is bounded by the capacity.
* :func:`recent_distinct` keeps each item's last use and ranks with a window
  limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.operators.sequencing import range_buckets

# Rows folded together in one ordered range, and ranges combined per tree node.
FOLD_ROWS = 100_000
FOLD_FANOUT = 1024


def majority(df: DataFrame, keys: Sequence[str], value: str, out: str = "majority") -> DataFrame:
    """The non-null value held by strictly more than half of the group's non-null rows, else null."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    c = F.when(F.col(value).isNotNull(), F.col("_c"))
    per = counts.groupBy(*keys).agg(
        F.sum(c).alias("_total"), F.max(c).alias("_top"), F.max_by(F.col(value), c).alias("_cand")
    )
    return per.select(*keys, F.when(F.col("_top") * 2 > F.col("_total"), F.col("_cand")).alias(out))


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, order: str, out: str = "mode") -> DataFrame:
    """The most frequent non-null value; among tied values the one whose last occurrence comes first."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"), F.max(order).alias("_last"))
    rank = F.when(F.col(value).isNotNull(), F.struct((-F.col("_c")).alias("c"), F.col("_last"), F.col(value)))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), rank).alias(out))


# --- best total with no two neighbours chosen -------------------------------------------------
#
# A run of values is summarised by m[p][q]: the best sum when the row before the run
# is taken (p) and the run's last row is taken (q). Null stands for "impossible":
# greatest() skips it and + propagates it.


def _empty_matrix() -> Column:
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    return F.struct(zero.alias("m00"), none.alias("m01"), none.alias("m10"), zero.alias("m11"))


def _step(m: Column, x: Column) -> Column:
    return F.struct(
        F.greatest(m["m00"], m["m01"]).alias("m00"),
        (m["m00"] + x).alias("m01"),
        F.greatest(m["m10"], m["m11"]).alias("m10"),
        (m["m10"] + x).alias("m11"),
    )


def _combine(a: Column, b: Column) -> Column:
    def cell(i: str, j: str) -> Column:
        return F.greatest(a[f"m{i}0"] + b[f"m0{j}"], a[f"m{i}1"] + b[f"m1{j}"])

    return F.struct(cell("0", "0").alias("m00"), cell("0", "1").alias("m01"), cell("1", "0").alias("m10"), cell("1", "1").alias("m11"))


def fold_values(values: Column) -> Column:
    """Matrix summary of an array of longs in order."""
    return F.aggregate(values, _empty_matrix(), lambda m, x: _step(m, x))


def fold_matrices(matrices: Column) -> Column:
    """Matrix summary of an ordered array of run summaries."""
    return F.aggregate(matrices, _empty_matrix(), lambda acc, m: _combine(acc, m))


def linear_best(m: Column) -> Column:
    """Best non-adjacent total of a run (nothing before its first row)."""
    return F.greatest(m["m00"], m["m01"])


def circular_best(m: Column, n: Column) -> Column:
    """Best total when the first and last rows are neighbours too; one row gives its own value."""
    return F.when(n == 1, m["m01"]).otherwise(F.greatest(m["m00"], m["m11"]))


def max_nonadjacent_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: Sequence[str],
    out: str = "best",
    fold_rows: int = FOLD_ROWS,
    fanout: int = FOLD_FANOUT,
) -> DataFrame:
    """Largest sum of a group's values in ``order`` with no two consecutive rows chosen.

    Values must be non-negative; a group holding a negative value gets null. Null
    values count as 0 in their place. ``order`` must be unique within a group.
    """
    keys = list(keys)
    order = list(order)
    x = F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))
    tagged = range_buckets(df.withColumn("_x", x), keys, order, rows_per_range=fold_rows)
    entries = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col("_x").alias("x"))))
    runs = tagged.groupBy(*keys, "_bucket").agg(
        fold_values(F.transform(entries, lambda e: e["x"])).alias("_m"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_x").alias("_min"),
    )
    mid = runs.groupBy(*keys, F.floor(F.col("_bucket") / fanout).alias("_node")).agg(
        fold_matrices(F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "_m"))), lambda e: e["_m"])).alias("_m"),
        F.sum("_n").alias("_n"),
        F.min("_min").alias("_min"),
    )
    top = mid.groupBy(*keys).agg(
        fold_matrices(F.transform(F.array_sort(F.collect_list(F.struct("_node", "_m"))), lambda e: e["_m"])).alias("_m"),
        F.sum("_n").alias("_n"),
        F.min("_min").alias("_min"),
    )
    return top.select(*keys, F.when(F.col("_min") >= 0, linear_best(F.col("_m"))).alias(out))


def circular_nonadjacent_sum(values: Column) -> Column:
    """Best non-adjacent total of an array whose first and last elements are neighbours."""
    return circular_best(fold_values(values), F.size(values))


def best_fill(df: DataFrame, keys: Sequence[str], weight: str, capacity: int, out: str = "best") -> DataFrame:
    """Largest total weight of a subset of the group's rows not exceeding ``capacity`` (at least 0).

    Each row is one item used at most once; null weights are ignored. Weights are
    whole numbers; items heavier than the capacity and weightless items cannot
    change the answer and are dropped after counting.
    """
    w = F.col(weight).cast("long")
    counts = df.groupBy(*keys, w.alias("_w")).agg(F.count(F.lit(1)).alias("_c"))
    usable = (F.col("_w") > 0) & (F.col("_w") <= capacity)
    copies = F.least(F.col("_c"), F.floor(F.lit(capacity) / F.col("_w"))).cast("int")
    items = counts.groupBy(*keys).agg(F.collect_list(F.when(usable, F.struct("_w", copies.alias("_k")))).alias("_items"))
    flat = F.flatten(F.transform("_items", lambda e: F.array_repeat(e["_w"], e["_k"])))
    reachable = F.aggregate(
        flat,
        F.array(F.lit(0).cast("long")),
        lambda acc, item: F.array_distinct(
            F.concat(acc, F.filter(F.transform(acc, lambda s: s + item), lambda s: s <= capacity))
        ),
    )
    return items.select(*keys, F.array_max(reachable).alias(out))


def recent_distinct(
    df: DataFrame, keys: Sequence[str], item: str, order: Sequence[str], k: int = 5
) -> DataFrame:
    """The ``k`` most recently used distinct items per group, rank 1 being the latest last use."""
    last = df.groupBy(*keys, item).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_last"))
    w = Window.partitionBy(*keys).orderBy(F.col("_last").desc(), F.col(item))
    return (
        last.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, F.col("rank").cast("int").alias("rank"), item)
    )
