"""Moving a topic to more partitions, together with the positions of its consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.operators.offsets import assign_offsets
from recordweave.operators.routing import route_by_key, route_round_robin
from recordweave.operators.sequencing import count_at_most
from recordweave.session import job_dir, materialize

# Distinct positions per old partition at most, one per group.
MOST_GROUPS = 1 << 16


def move_records(records: DataFrame, n: int) -> DataFrame:
    """The distinct records of one topic with ``partition, offset`` in ``n`` partitions and ``old_partition, old_offset``.

    Keys go by their hash and keyless records in turn. The records of a new partition keep their old
    order, which is by offset and then partition.
    """
    old = records.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"}).withColumn("_text", utf8_text("key"))
    keyed = route_by_key(old.where(F.col("key").isNotNull()), n, key="_text")
    at = F.struct("old_offset", "old_partition")
    keyless = route_round_robin(old.where(F.col("key").isNull()).withColumn("_at", at), n, order="_at").drop("_at")
    routed = materialize(keyed.unionByName(keyless).drop("_text"), job_dir(records.sparkSession, "routed_records"))
    return assign_offsets(routed, order=("old_offset", "old_partition"))


def carry_positions(moved: DataFrame, positions: DataFrame, n: int) -> DataFrame:
    """Per group and new partition the first offset that leaves nothing unread behind.

    ``moved`` has the columns ``partition, offset, old_partition, old_offset``; ``positions`` has ``group_id,
    partition, position`` for the old partitions. A partition that a group never committed is unread. Records are counted
    once for all groups: only whole stretches between two positions of an old partition are told apart.
    """
    ends = positions.groupBy(F.col("partition").alias("old_partition")).agg(F.array_sort(F.collect_set("position")).alias("stops"))
    # One row per old partition, as long as there are groups.
    ends = F.broadcast(ends)
    stretch = F.coalesce(count_at_most(F.col("stops"), F.col("old_offset"), MOST_GROUPS), F.lit(0))
    pieces = moved.join(ends, "old_partition", "left").withColumn("stretch", stretch).groupBy("partition", "old_partition", "stretch")
    pieces = pieces.agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first"))
    pieces = materialize(pieces, job_dir(moved.sparkSession, "topic_pieces"))

    # Every stretch gets a row, also without records, so that each position finds what lies behind it.
    pairs = pieces.select("partition", "old_partition").distinct().join(ends, "old_partition", "left")
    stretches = pairs.select("partition", "old_partition", F.explode(F.sequence(F.lit(0), F.coalesce(F.size("stops"), F.lit(0)))).alias("stretch"))
    onwards = Window.partitionBy("partition", "old_partition").orderBy(F.desc("stretch"))
    behind = stretches.join(pieces, ["partition", "old_partition", "stretch"], "left").select(
        "partition", "old_partition", "stretch", F.sum("records").over(onwards).alias("unread"), F.min("first").over(onwards).alias("first")
    )

    groups = positions.select("group_id").distinct()
    read = positions.join(ends, positions["partition"] == F.col("old_partition")).select("group_id", "old_partition", F.array_position("stops", F.col("position")).cast("int").alias("stretch"))
    olds = pieces.select(F.collect_set("old_partition")).scalar()
    starts = groups.select("group_id", F.explode(olds).alias("old_partition")).join(read, ["group_id", "old_partition"], "left")
    unread = starts.fillna(0, ["stretch"]).join(behind, ["old_partition", "stretch"]).groupBy("group_id", "partition")
    unread = unread.agg(F.sum("unread").alias("unread"), F.min("first").alias("first"))

    sizes = pieces.groupBy("partition").agg(F.sum("records").alias("end_offset"))
    wanted = groups.select("group_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("partition"))
    found = wanted.join(sizes, "partition", "left").join(unread, ["group_id", "partition"], "left").fillna(0, ["end_offset", "unread"])
    position = F.coalesce("first", "end_offset")
    # New offsets have no gaps, and all unread records lie at or above the position.
    return found.select("group_id", "partition", position.alias("position"), "end_offset", "unread", (F.col("end_offset") - position - F.col("unread")).alias("reread"))
