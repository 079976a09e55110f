"""Order-dependent window work within groups, without funnelling a large group through one task.

A window partitioned by the group puts every row of a group into one task, so a
topic partition holding a third of the data would be sorted by a single core.
Here each large group is cut into ranges of about equal size, whatever its values
look like: a hash picks a sample of the rows, and every so many sampled rows a new
range starts. The hash depends on the rows alone, so every use of the ranges agrees,
also after a lost executor. Work runs per range in parallel; what crosses a range
boundary (a running count, a running maximum, the last row) is carried over by
a small per-range table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range when a group is split; a sort of this many rows fits one task comfortably.
DEFAULT_ROWS_PER_RANGE = 2_000_000
# Sampled rows per range: sizes then differ by about a sixteenth. Smaller ranges are cut exactly.
SAMPLES_PER_RANGE = 256
# Ranges per group at most, which bounds the per-range tables by the number of groups.
MOST_RANGES = 10_000


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null keys match null keys (a null group is still a group)."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], *[F.col(c) for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{c}" for c in cols])


def count_at_most(sorted_values: Column, value: Column, most: int) -> Column:
    """How many elements of a sorted array of up to ``most`` are at most ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])

    def advance(found: Column, step: Column) -> Column:
        fits = (found + step <= F.size(sorted_values)) & (F.get(sorted_values, found + step - 1) <= value)
        return F.when(fits, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), advance)


def cut_points(source: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], rows_per_range: int, most_ranges: int = MOST_RANGES) -> DataFrame:
    """Per group of more than ``rows_per_range`` rows the sorted first ``order_cols`` of its second and later ranges, as ``_cuts``."""
    cols = [*group_cols, *order_cols]
    every = max(1, rows_per_range // SAMPLES_PER_RANGE)
    sample = source.select(*cols)
    if every > 1:
        sample = sample.where(F.pmod(F.xxhash64(*cols), F.lit(every)) == 0)
    number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) - 1
    starts = sample.withColumn("_number", number).where((F.col("_number") > 0) & (F.col("_number") % round(rows_per_range / every) == 0))
    cuts = starts.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct(*order_cols))).alias("_cuts"))
    kept = F.greatest(F.lit(1), F.ceil(F.size("_cuts") / most_ranges))
    return cuts.withColumn("_cuts", F.filter("_cuts", lambda _, i: i % kept == 0))


def range_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: str | Sequence[str],
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    small_groups: bool = False,
    sizing: DataFrame | None = None,
    most_ranges: int = MOST_RANGES,
) -> DataFrame:
    """Add ``_bucket``: a range number within the group, non-decreasing in ``order_cols``.

    Ranges hold about ``rows_per_range`` rows; rows equal in ``order_cols`` share one.
    They are cut by ``sizing`` (default ``df``): any DataFrame holding at
    least the groups and order values of ``df``, such as the raw scan ``df`` was
    deduplicated from. Sizes only steer parallelism, so a cheap superset avoids
    computing an expensive ``df`` twice.
    """
    group_cols = list(group_cols)
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    cuts = cut_points(df if sizing is None else sizing, group_cols, order_cols, rows_per_range, most_ranges)
    if small_groups:
        cuts = F.broadcast(cuts)
    place = count_at_most(F.col("_cuts"), F.struct(*order_cols), most_ranges)
    bucket = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(place)
    return join_null_safe(df, cuts, group_cols, how="left").withColumn("_bucket", bucket.cast("long")).drop("_cuts")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out: str = "rank",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    small_groups: bool = False,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` must be unique within a group and ascending. ``small_groups`` says the number of groups is
    bounded by configuration (such as the topics of a layout), so the per-group
    tables are broadcast; otherwise adaptive execution picks the join.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    tagged = range_buckets(df, group_cols, order_cols, rows_per_range, small_groups, sizing)
    part = Window.partitionBy(*group_cols, "_bucket")
    local = tagged.withColumn("_local", F.row_number().over(part.orderBy(*order_cols)) - 1)
    # Counted ahead of the window, so only one partial count per range is shuffled, not the rows again.
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_range_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group_cols, "_bucket", F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_start"))
    if small_groups:
        starts = F.broadcast(starts)
    return (
        join_null_safe(local, starts, [*group_cols, "_bucket"])
        .withColumn(out, (F.col("_start") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_start")
    )


def running_totals_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    totals: Mapping[str, Column],
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    small_groups: bool = False,
) -> DataFrame:
    """Add the sum of each column of ``totals`` over the group's rows with a smaller ``order_col`` (0 without any).

    ``order_col`` holds whole numbers without nulls; rows that share one do not count for each other.
    """
    group_cols, names = list(group_cols), list(totals)
    tagged = range_buckets(df.withColumns({f"_v_{name}": value.cast("long") for name, value in totals.items()}), group_cols, order_col, rows_per_range, small_groups)
    sums = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in names])
    ranges_before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*group_cols, "_bucket", *[F.sum(f"_s_{name}").over(ranges_before).alias(f"_c_{name}") for name in names])
    if small_groups:
        carried = F.broadcast(carried)
    smaller = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumns({f"_l_{name}": F.sum(f"_v_{name}").over(smaller) for name in names})
    both = {name: F.coalesce(F.col(f"_l_{name}"), F.lit(0)) + F.coalesce(F.col(f"_c_{name}"), F.lit(0)) for name in names}
    helpers = [f"_{kind}_{name}" for kind in "vlc" for name in names]
    return join_null_safe(local, carried, [*group_cols, "_bucket"]).withColumns(both).drop("_bucket", *helpers)


def running_max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out: str = "seen",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    small_groups: bool = False,
    sizing: DataFrame | None = None,
    first_col: str | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among earlier rows of the group (null for the first row).

    With ``first_col``, rows sharing an ``order_col`` value are copies: ``first_col``
    marks one row of each run, and on it ``out`` covers only rows with a smaller
    ``order_col`` value, so the input needs no deduplication first.
    """
    group_cols = list(group_cols)
    tagged = range_buckets(df, group_cols, order_col, rows_per_range, small_groups, sizing)
    # Taken ahead of the window, so only one partial maximum per range is shuffled, not the rows again.
    per_bucket = tagged.groupBy(*group_cols, "_bucket").agg(F.max(value_col).alias("_bmax"))
    part = Window.partitionBy(*group_cols, "_bucket")
    w = part.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    if first_col is not None:
        before = F.lag(order_col).over(part.orderBy(order_col))
        tagged = tagged.withColumn(first_col, before.isNull() | (before != F.col(order_col)))
    local = tagged.withColumn("_local_max", F.max(value_col).over(w))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group_cols, "_bucket", F.max("_bmax").over(before).alias("_carry"))
    if small_groups:
        carried = F.broadcast(carried)
    return (
        join_null_safe(local, carried, [*group_cols, "_bucket"])
        .withColumn(out, F.greatest(F.col("_local_max"), F.col("_carry")))
        .drop("_bucket", "_local_max", "_carry")
    )


def previous_distinct_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    cols: Sequence[str],
    out: str = "previous",
    first_col: str = "first_of_run",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    small_groups: bool = False,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: ``cols`` of the previous row of the group, without deduplicating copies first.

    Rows sharing an ``order_col`` value within a group are copies. ``first_col``
    marks one row of each run of copies; on that row ``out`` is ``struct(cols)`` of
    the run with the next lower ``order_col`` value (null for the group's first
    run). Copies stay next to each other in the window's sort, so no separate
    deduplication shuffle is needed; ``out`` on the other copies is unspecified.
    One value of ``cols`` per range is sent to all tasks, so ``cols`` should be
    narrow: pass digests of long values.
    """
    group_cols = list(group_cols)
    tagged = range_buckets(df, group_cols, order_col, rows_per_range, small_groups, sizing)
    # Taken ahead of the window, so only one partial last row per range is shuffled, not the rows again.
    tails = tagged.groupBy(*group_cols, "_bucket").agg(*[F.max_by(c, order_col).alias(f"_tail_{c}") for c in cols])
    tail = F.struct(*[F.col(f"_tail_{c}").alias(c) for c in cols])
    part = Window.partitionBy(*group_cols, "_bucket")
    w = part.orderBy(order_col)
    row = F.struct(*[F.col(c) for c in cols])
    before = F.lag(order_col).over(w)
    marked = tagged.withColumn(first_col, before.isNull() | (before != F.col(order_col)))
    local = marked.withColumn(
        "_prev", F.last(F.when(F.col(first_col), row), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    carried = tails.select(
        *group_cols,
        "_bucket",
        F.lag(tail).over(Window.partitionBy(*group_cols).orderBy("_bucket")).alias("_carry"),
    )
    if small_groups:
        carried = F.broadcast(carried)
    return (
        join_null_safe(local, carried, [*group_cols, "_bucket"])
        .withColumn(out, F.coalesce(F.col("_prev"), F.col("_carry")))
        .drop("_bucket", "_prev", "_carry")
    )
