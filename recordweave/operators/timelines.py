"""What the rows of a key tell in time order: cache hits, sessions, periods of validity, traces.

A key may hold a large share of all rows. Its rows are therefore worked on in
ranges (see :mod:`recordweave.operators.sequencing`), each of which leaves a small summary
for the ones behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.operators.folds import FOLD_ROWS
from recordweave.operators.sequencing import DEFAULT_ROWS_PER_RANGE, join_null_safe, previous_distinct_within, range_buckets
from recordweave.session import job_dir, materialize

# --- least-recently-used caches ---------------------------------------------------------------
#
# A use hits a cache of c items if fewer than c other items were used since the item's last
# use. A range of uses is summarised by the hits within it, the first c items it used
# (only those can still hit what earlier ranges left in the cache) and the last c ones.


def _use(state: Column, item: Column, capacity: int) -> Column:
    hit = F.array_contains(state["cache"], item)
    others = F.array_remove(state["cache"], item)
    return F.struct(
        F.slice(F.concat(F.array(item), others), 1, capacity).alias("cache"),
        F.when(~hit & (F.size(state["firsts"]) < capacity), F.concat(state["firsts"], F.array(item))).otherwise(state["firsts"]).alias("firsts"),
        (state["hits"] + hit.cast("long")).alias("hits"),
    )


def _replay(cache: Column, items: Column, capacity: int) -> Column:
    empty = F.array().cast("array<string>")
    start = F.struct(cache.alias("cache"), empty.alias("firsts"), F.lit(0).cast("long").alias("hits"))
    return F.aggregate(items, start, lambda state, item: _use(state, item, capacity))


def cache_hits(uses: DataFrame, key: str, item: str, order: Sequence[str], capacity: int, fold_rows: int = FOLD_ROWS) -> DataFrame:
    """``key, uses, hits, evictions, hit_ratio`` of a least-recently-used cache of ``capacity`` items per key.

    ``item`` is a text column without nulls and ``order`` is unique within a key.
    """
    empty = F.array().cast("array<string>")
    entries = F.array_sort(F.collect_list(F.struct(*order, F.col(item).alias("item"))))
    ranges = range_buckets(uses, [key], order, fold_rows).groupBy(key, "_bucket").agg(
        _replay(empty, F.transform(entries, lambda e: e["item"]), capacity).alias("part"), F.count(F.lit(1)).alias("uses")
    )

    def append(state: Column, part: Column) -> Column:
        gained = _replay(state["cache"], part["firsts"], capacity)["hits"]
        cache = F.slice(F.array_distinct(F.concat(part["cache"], state["cache"])), 1, capacity)
        return F.struct(cache.alias("cache"), (state["hits"] + part["hits"] + gained).alias("hits"))

    parts = F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "part"))), lambda e: e["part"])
    start = F.struct(empty.alias("cache"), F.lit(0).cast("long").alias("hits"))
    total = ranges.groupBy(key).agg(F.sum("uses").alias("uses"), F.aggregate(parts, start, append).alias("end"))
    # Every miss puts an item in the cache, and what isn't there at the end was evicted.
    evictions = F.col("uses") - F.col("end.hits") - F.size("end.cache")
    return total.select(key, "uses", F.col("end.hits").alias("hits"), evictions.alias("evictions"), (F.col("end.hits") / F.col("uses")).alias("hit_ratio"))


# --- sessions ---------------------------------------------------------------------------------


def with_session_start(rows: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], gap: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``session_start``: the time of the first row of each row's session.

    A row more than ``gap`` (an interval such as ``30 minutes``) after the previous one of its key starts a
    session. ``order`` begins with ``time`` and is unique within a key. The rows are written once to the
    job folder, so that what crosses a range boundary is taken from them without sorting again.
    """
    keys = list(keys)
    tagged = range_buckets(rows, keys, order, rows_per_range)
    ranges_before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = tagged.groupBy(*keys, "_bucket").agg(F.max(time).alias("_last"))
    last = last.select(*keys, "_bucket", F.max("_last").over(ranges_before).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    previous = F.coalesce(F.lag(time).over(inside), F.col("_before"))
    starts = previous.isNull() | (F.col(time) > previous + F.expr(f"INTERVAL {gap}"))
    marked = join_null_safe(tagged, last, [*keys, "_bucket"]).withColumn("_starts", F.when(starts, F.col(time))).drop("_before")
    marked = marked.withColumn("_start", F.max("_starts").over(inside.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")
    marked = materialize(marked, job_dir(rows.sparkSession, "session_rows"))
    open_sessions = marked.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_open"))
    open_sessions = open_sessions.select(*keys, "_bucket", F.max("_open").over(ranges_before).alias("_open"))
    joined = join_null_safe(marked, open_sessions, [*keys, "_bucket"])
    return joined.withColumn("session_start", F.coalesce("_start", "_open")).drop("_bucket", "_start", "_open")


# --- periods of validity ----------------------------------------------------------------------


def validity_periods(changes: DataFrame, key: str, value: str, time: str, order: Sequence[str], rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """``key, value, valid_from, valid_to``: how long each key held each value.

    Of several changes of a key at one ``time`` the last by ``order`` counts. A null value deletes
    the key, which ends its period and makes no row. Repeated equal values are one
    period; ``valid_to`` is null while it lasts. Keys are never null.
    """
    latest = changes.groupBy(key, time).agg(F.max_by(value, F.struct(*order)).alias(value))
    digest = latest.withColumn("_digest", F.sha2(F.col(value).cast("binary"), 256))
    compared = previous_distinct_within(digest, [key], time, ["_digest"], "_previous", "_first", rows_per_range)
    # A key that begins with a deletion was absent before, too.
    turns = compared.where(~F.col("_digest").eqNullSafe(F.col("_previous._digest"))).select(key, value, time)
    turns = materialize(turns, job_dir(changes.sparkSession, "value_changes"))
    backwards = turns.withColumn("_back", -F.unix_micros(time))
    ended = previous_distinct_within(backwards, [key], "_back", [time], "_next", "_first", rows_per_range)
    return ended.where(F.col(value).isNotNull()).select(key, value, F.col(time).alias("valid_from"), F.col(f"_next.{time}").alias("valid_to"))


# --- traces -----------------------------------------------------------------------------------


def request_traces(entries: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """One row per ``log_id`` of log entries: times, number, path through the services, errors.

    Entries are ordered by ``logged_at`` and ``entry_id``; rows equal in both are copies and count once. Only entries
    at which the service changes are gathered for the path.
    """
    at = F.struct("logged_at", "entry_id")
    cols = ["log_id", "service", "message", "logged_at", F.lower("level").alias("level"), at.alias("at")]
    ordered = previous_distinct_within(entries.select(*cols), ["log_id"], "at", ["service"], "before", "first", rows_per_range)
    is_error = F.coalesce(F.col("level") == "error", F.lit(False))
    moved = ~F.col("service").eqNullSafe(F.col("before.service")) | F.col("before").isNull()
    steps = F.array_sort(F.collect_list(F.when(moved, F.struct("at", "service"))))
    return ordered.where("first").groupBy("log_id").agg(
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        F.count(F.lit(1)).alias("entries"),
        F.transform(steps, lambda step: step["service"]).alias("path"),
        F.count_if(is_error).alias("errors"),
        F.min_by("message", F.when(is_error, F.col("at"))).alias("first_error"),
    )
