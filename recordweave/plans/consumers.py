"""Jobs relating consumer-group commit logs to landed topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.operators import consumers, growth
from recordweave.operators.merge import bucket_count, merge_into_bucketed
from recordweave.operators.sequencing import DEFAULT_ROWS_PER_RANGE, running_max_before, running_totals_before
from recordweave.session import job_dir, materialize, read_table, table_bytes, table_name
from recordweave.sources.formats import clustered
from recordweave.sources.topics import distinct_records, read_topic


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def _commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_commits")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and partition: committed position, end offset and unread records."""
    return consumers.consumer_lag(_records(spark, base_dir), _commits(spark, base_dir))


CONSUMER_LAG_SQL = """
WITH pos AS (SELECT group_id, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
             FROM offset_commits GROUP BY ALL),
gt AS (SELECT DISTINCT group_id, topic FROM offset_commits),
offs AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
present AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM offs GROUP BY ALL),
cand AS (SELECT gt.group_id, gt.topic, p.partition FROM gt JOIN present p ON gt.topic = p.topic
         UNION SELECT group_id, topic, partition FROM pos)
SELECT c.group_id, c.topic, c.partition, pos.position, present.end_offset,
       (SELECT count(*) FROM offs o WHERE o.topic = c.topic AND o.partition = c.partition
          AND (pos.position IS NULL OR o."offset" >= pos.position)) AS lag
FROM cand c LEFT JOIN pos ON c.group_id = pos.group_id AND c.topic = pos.topic AND c.partition = pos.partition
LEFT JOIN present ON c.topic = present.topic AND c.partition = present.partition
"""


def consumed_flags(spark: SparkSession, base_dir: str, group: str = "archiver") -> DataFrame:
    """Every distinct landed record flagged consumed or not by one group."""
    records = distinct_records(_records(spark, base_dir).select("topic", "partition", "offset"))
    return consumers.consumed_flags(records, consumers.group_positions(_commits(spark, base_dir), group))


CONSUMED_FLAGS_SQL = """
WITH pos AS (SELECT topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
             FROM offset_commits WHERE group_id = 'archiver' GROUP BY ALL),
d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records)
SELECT d.topic, d.partition, d."offset", coalesce(d."offset" < pos.position, false) AS consumed
FROM d LEFT JOIN pos ON d.topic = pos.topic AND d.partition = pos.partition
"""


def uncommitted_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (group, topic, partition) with landed data that the group has never committed."""
    return consumers.uncommitted_partitions(_records(spark, base_dir), _commits(spark, base_dir))


UNCOMMITTED_PARTITIONS_SQL = """
SELECT g.group_id, p.topic, p.partition
FROM (SELECT DISTINCT group_id FROM offset_commits) g, (SELECT DISTINCT topic, partition FROM topic_records) p
EXCEPT
SELECT group_id, topic, partition FROM offset_commits
"""


def read_from_committed(
    spark: SparkSession, base_dir: str, group: str = "fraud-scorer", reset: str = "earliest"
) -> DataFrame:
    """Records of a group's topics from its committed positions, with a reset policy elsewhere."""
    return consumers.read_from_positions(_records(spark, base_dir), _commits(spark, base_dir), group, reset)


READ_FROM_COMMITTED_SQL = """
WITH pos AS (SELECT topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS position
             FROM offset_commits WHERE group_id = 'fraud-scorer' GROUP BY ALL),
t AS (SELECT DISTINCT topic FROM offset_commits WHERE group_id = 'fraud-scorer')
SELECT r.topic, r.partition, r."offset", r.key, r.value
FROM topic_records r JOIN t ON r.topic = t.topic
LEFT JOIN pos ON r.topic = pos.topic AND r.partition = pos.partition
WHERE pos.position IS NULL OR r."offset" >= pos.position
"""


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with a key, in the columns a compacted topic keeps."""
    return records.where(F.col("key").isNotNull()).select("topic", "key", "value", "partition", "offset", "timestamp")


def compacted_topic_view(
    spark: SparkSession,
    base_dir: str,
    table_dir: str | None = None,
    current_table: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Latest value of every key per topic merged into a compacted table; tombstoned keys are absent.

    The latest record per (topic, key) wins by (timestamp, partition, offset). A
    newer record replaces the stored one and a key whose newest record has a null
    value is absent from the result. The table keeps such tombstones, so that an older
    record cannot restore the key. It is stored in buckets on (topic, key); with ``current_table`` (its present version) the merge reads that version
    bucket by bucket and shuffles only the new records. The next version is saved
    as ``table`` at ``table_dir``.
    """
    target = table_dir or job_dir(spark, "compacted_topic_view")
    current = spark.table(current_table) if current_table else None
    merged = merge_into_bucketed(
        current, keyed_records(_records(spark, base_dir)), keys=["topic", "key"], order=["timestamp", "partition", "offset"],
        table=table or table_name("compacted"), path=target,
        buckets=bucket_count(spark, current_table, table_bytes(spark, base_dir, "topic_records")),
    )
    return merged.where(F.col("value").isNotNull()).select("topic", "key", utf8_text("value").alias("value"), "partition", "offset")


def commit_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards: below the highest offset it committed before.

    Exact copies of commits count once. Commits are ordered by commit_ts, then
    committed_offset; ``previous_high`` is the highest earlier committed offset.
    """
    commits = _commits(spark, base_dir).select("group_id", "topic", "partition", "commit_ts", "committed_offset").distinct()
    ordered = commits.withColumn("_at", F.struct("commit_ts", "committed_offset"))
    seen = running_max_before(ordered, ["group_id", "topic", "partition"], "_at", "committed_offset", "previous_high")
    found = seen.where(F.col("committed_offset") < F.col("previous_high"))
    return found.select("group_id", "topic", "partition", "commit_ts", "committed_offset", "previous_high")


COMMIT_RESETS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, partition, commit_ts, committed_offset FROM offset_commits),
w AS (SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_ts, committed_offset
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high FROM c)
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_high FROM w WHERE committed_offset < previous_high
"""


def grow_topic(spark: SparkSession, base_dir: str, topic: str = "web-clicks", n: int = 9, out_dir: str | None = None) -> DataFrame:
    """Move a topic to ``n`` partitions and give every consumer group positions that skip nothing unread.

    The records are written under ``out_dir/topic`` by new partition and the new positions under ``out_dir/positions``.
    """
    target = out_dir or job_dir(spark, "grow_topic")
    moved = growth.move_records(distinct_records(read_topic(_records(spark, base_dir), topic)), n)
    clustered(moved, "partition").write.mode("errorifexists").partitionBy("partition").parquet(f"{target}/topic")
    written = spark.read.schema(moved.schema).parquet(f"{target}/topic")
    positions = consumers.group_positions(_commits(spark, base_dir).where(F.col("topic") == topic)).select("group_id", "partition", "position")
    carried = growth.carry_positions(written.select("partition", "offset", "old_partition", "old_offset"), positions, n)
    return materialize(carried, f"{target}/positions")


def trim_topics(spark: SparkSession, base_dir: str, max_age: str = "7 days", max_bytes: int = 20_000, out_dir: str | None = None, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Trim every topic partition to an age and a size, oldest offsets first, and name the groups that lose unread records.

    A partition starts at its first record that is at most ``max_age`` older than the latest record of all and has no more
    than ``max_bytes`` of keys and values from it on. The trimmed topics are written under ``out_dir``.
    """
    place = ["topic", "partition"]
    records = distinct_records(_records(spark, base_dir))
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    sizes = materialize(records.select(*place, "offset", "timestamp", size.cast("long").alias("size")), job_dir(spark, "record_sizes"))
    # A few numbers per partition of the topics.
    whole = F.broadcast(sizes.groupBy(*place).agg(F.sum("size").alias("all_bytes"), F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("end")))
    before = running_totals_before(sizes, place, "offset", {"bytes_before": F.col("size"), "records_before": F.lit(1)}, rows_per_range, small_groups=True)
    oldest = sizes.agg(F.max("timestamp") - F.expr(f"INTERVAL {max_age}")).scalar()
    fits = (F.col("timestamp") >= oldest) & (F.col("all_bytes") - F.col("bytes_before") <= max_bytes)
    first = F.min(F.when(fits, F.struct("offset", "records_before", "bytes_before"))).alias("first")
    starts = before.join(whole, place).groupBy(*place).agg(first, *[F.first(name).alias(name) for name in ("all_bytes", "records", "end")])
    removed, last_removed = F.coalesce("first.records_before", "records"), F.max(F.when(F.col("offset") < F.col("start_offset"), F.col("offset")))
    starts = materialize(
        starts.select(
            *place, F.coalesce("first.offset", "end").alias("start_offset"), (F.col("records") - removed).alias("kept"), removed.alias("removed"),
            F.coalesce("first.bytes_before", "all_bytes").alias("removed_bytes"),
        ),
        job_dir(spark, "topic_starts"),
    )
    kept = records.join(F.broadcast(starts.select(*place, "start_offset")), place).where(F.col("offset") >= F.col("start_offset"))
    clustered(kept.drop("start_offset"), *place).write.mode("errorifexists").partitionBy(*place).parquet(out_dir or job_dir(spark, "trim_topics"))

    ends = sizes.join(F.broadcast(starts.select(*place, "start_offset")), place).groupBy(*place).agg(last_removed.alias("last_removed"))
    losing = consumers.group_positions(_commits(spark, base_dir)).join(ends, place).where(F.col("position") <= F.col("last_removed"))
    losing = losing.groupBy(*place).agg(F.array_sort(F.collect_set("group_id")).alias("losing_groups"))
    return starts.join(losing, place, "left").withColumn("losing_groups", F.coalesce("losing_groups", F.array().cast("array<string>")))
