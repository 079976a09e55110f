"""Consumer-group positions over a commit log, and what they mean for a landed topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]


def group_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Position per (group_id, topic, partition): the offset of the latest commit, ties the larger offset.

    A later commit may be lower than an earlier one (a manual reset); it still wins.
    """
    if group is not None:
        commits = commits.where(F.col("group_id") == F.lit(group))
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("position")
    )


def consumed_flags(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Each record flagged consumed when its offset lies below its partition's position.

    ``positions`` has one row per committed partition of one group, so its size
    is bounded by the partitions of the cluster and it is broadcast.
    """
    pos = F.broadcast(positions.select("topic", "partition", "position"))
    return records.join(pos, on=PARTITION_KEY, how="left").select(
        "topic", "partition", "offset", F.coalesce(F.col("offset") < F.col("position"), F.lit(False)).alias("consumed")
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition of its topics: position, end offset and records not yet read.

    Lag counts distinct offsets at or above the position (all of them without a
    position). Offsets are made distinct once; the per-partition counts then come
    from a broadcast join with the small position table.
    """
    positions = group_positions(commits)
    group_topics = commits.select("group_id", "topic").distinct()
    offsets = records.select("topic", "partition", "offset").distinct()
    present = offsets.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))
    from_records = F.broadcast(group_topics).join(present.select(*PARTITION_KEY), on="topic")
    candidates = from_records.unionByName(positions.select("group_id", "topic", "partition")).distinct()
    candidates = candidates.join(positions, on=["group_id", *PARTITION_KEY], how="left")
    unread = (
        offsets.join(F.broadcast(candidates), on=PARTITION_KEY)
        .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        candidates.join(present, on=PARTITION_KEY, how="left")
        .join(unread, on=["group_id", *PARTITION_KEY], how="left")
        .select(
            "group_id", "topic", "partition", "position", "end_offset", F.coalesce("lag", F.lit(0)).cast("long").alias("lag")
        )
    )


def uncommitted_partitions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """(group, topic, partition) for every group and landed partition the group never committed.

    The set of groups is a scalar subquery over the commit log; each landed
    partition removes the groups that committed it, so no pairs are built.
    """
    all_groups = commits.select(F.array_sort(F.collect_set("group_id"))).scalar()
    committed = commits.groupBy(*PARTITION_KEY).agg(F.collect_set("group_id").alias("_done"))
    present = records.select(*PARTITION_KEY).distinct()
    return (
        present.join(committed, on=PARTITION_KEY, how="left")
        .select(
            *PARTITION_KEY,
            F.explode(F.array_except(all_groups, F.coalesce(F.col("_done"), F.array().cast("array<string>")))).alias(
                "group_id"
            ),
        )
        .select("group_id", *PARTITION_KEY)
    )


def read_from_positions(records: DataFrame, commits: DataFrame, group: str, reset: str = "earliest") -> DataFrame:
    """Records of the group's topics from its positions on, with a reset policy for partitions without one.

    ``earliest`` reads such partitions whole, ``latest`` reads nothing of them and
    ``none`` raises naming them.
    """
    if reset not in ("earliest", "latest", "none"):
        raise ValueError(f"unknown reset policy {reset!r}")
    positions = group_positions(commits, group).select(*PARTITION_KEY, "position")
    topics = commits.where(F.col("group_id") == F.lit(group)).select("topic").distinct()
    mine = records.join(F.broadcast(topics), on="topic", how="left_semi")
    if reset == "none":
        missing = (
            mine.select(*PARTITION_KEY).distinct().join(F.broadcast(positions), on=PARTITION_KEY, how="left_anti")
        )
        # As many names as partitions at most travel to the driver, for the error message.
        names = [f"{r.topic}-{r.partition}" for r in missing.orderBy(*PARTITION_KEY).collect()]
        if names:
            raise RuntimeError(
                f"group {group!r} has no committed position for partitions {', '.join(names)} and reset is 'none'"
            )
    joined = mine.join(F.broadcast(positions), on=PARTITION_KEY, how="left")
    keep = F.col("offset") >= F.col("position")
    if reset == "earliest":
        keep = F.col("position").isNull() | keep
    return joined.where(keep).select("topic", "partition", "offset", "key", "value")
