"""Table layout jobs: bucketed and partitioned tables, ORC and Parquet round trips,
compaction of small files and several outputs from one pass."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.session import job_dir, read_table, stored_bytes, table_bytes
from recordweave.sources.formats import clustered
from recordweave.sources.topics import RECORD_COLUMNS

COMPACT_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def save_bucketed(df: DataFrame, name: str, buckets: int, by: str, location: str) -> DataFrame:
    """Store ``df`` as a catalog table in ``buckets`` buckets on ``by``, sorted by it within each bucket."""
    # Dealt out by the bucket column into as many tasks as buckets, each bucket is one sorted file.
    df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by).option("path", location).mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def write_bucketed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The outbox stored as a table of four buckets on record_id, sorted within buckets, read back."""
    target = out_dir or job_dir(spark, "write_bucketed")
    return save_bucketed(read_table(spark, base_dir, "outbox_records"), _table_name("outbox_bucketed"), 4, "record_id", target)


def bucketed_join(spark: SparkSession, base_dir: str, buckets: int = 8, out_dir: str | None = None) -> DataFrame:
    """Outbox and distinct receipts, both stored in ``buckets`` buckets on record_id, joined without a shuffle."""
    target = out_dir or job_dir(spark, "bucketed_join")
    outbox = save_bucketed(
        read_table(spark, base_dir, "outbox_records").select("record_id", "topic", "key"),
        _table_name("outbox_b"), buckets, "record_id", f"{target}/outbox",
    )
    receipts = save_bucketed(
        read_table(spark, base_dir, "send_receipts").distinct().select("record_id", "attempt", "error"),
        _table_name("receipts_b"), buckets, "record_id", f"{target}/receipts",
    )
    # Both sides share the bucketing, so a sort-merge join reads them bucket by bucket with no exchange.
    return outbox.hint("merge").join(receipts, on="record_id", how="inner").select(
        "record_id", "attempt", "topic", "key", "error"
    )


BUCKETED_JOIN_SQL = """
SELECT o.record_id, r.attempt, o.topic, o.key, r.error
FROM outbox_records o JOIN (SELECT DISTINCT * FROM send_receipts) r ON o.record_id = r.record_id
"""


def orc_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The outbox written as zlib-compressed ORC and read back."""
    target = out_dir or job_dir(spark, "orc_round_trip")
    df = read_table(spark, base_dir, "outbox_records")
    df.write.mode("errorifexists").option("compression", "zlib").orc(target)
    return spark.read.schema(df.schema).orc(target)


def parquet_topic_layout(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed records written under one folder per topic and partition, read back with their types."""
    target = out_dir or job_dir(spark, "parquet_topic_layout")
    df = read_table(spark, base_dir, "topic_records")
    clustered(df, "topic", "partition").write.mode("errorifexists").partitionBy("topic", "partition").parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*RECORD_COLUMNS)


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int) -> DataFrame:
    """Rewrite the Parquet table at ``src`` into ``ceil(bytes / target_bytes)`` files at ``dst``."""
    df = spark.read.parquet(src)
    n = max(1, math.ceil(stored_bytes(spark, src) / target_bytes))
    df.repartition(n).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def compact_files(
    spark: SparkSession, base_dir: str, target_bytes: int = 128 * 1024 * 1024, small_files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Landed records stored as many small files, then rewritten to a new path as fewer files near ``target_bytes``.

    Unless ``small_files`` says otherwise, there are four small files per ``target_bytes`` of records, and 64 at least.
    """
    target = out_dir or job_dir(spark, "compact_files")
    small_files = small_files or max(64, math.ceil(4 * table_bytes(spark, base_dir, "topic_records") / target_bytes))
    records = read_table(spark, base_dir, "topic_records").select(*COMPACT_COLUMNS)
    records.repartition(small_files).write.mode("errorifexists").parquet(f"{target}/small")
    return compact(spark, f"{target}/small", f"{target}/compacted", target_bytes).select(*COMPACT_COLUMNS)


def multi_insert_targets() -> dict:
    """Targets fed from one pass: name and the condition a record must meet."""
    return {
        "keyed": F.col("key").isNotNull(),
        "keyless": F.col("key").isNull(),
        "large": F.coalesce(F.octet_length("value"), F.lit(0)) > 4096,
    }


def multi_insert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Several filtered target tables fed from one read of the landed records; row counts read back.

    Each row is tagged with every target it belongs to and written once,
    partitioned by target, so one scan and one write job feed all targets.
    """
    target = out_dir or job_dir(spark, "multi_insert")
    df = read_table(spark, base_dir, "topic_records")
    tags = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in multi_insert_targets().items()]), lambda t: t.isNotNull()
    )
    clustered(df.withColumn("target", F.explode(tags)), "target").write.mode("errorifexists").partitionBy("target").parquet(target)
    return spark.read.parquet(target).groupBy("target").agg(F.count(F.lit(1)).alias("rows"))


MULTI_INSERT_SQL = """
SELECT 'keyed' AS target, count(*) AS rows FROM topic_records WHERE key IS NOT NULL
UNION ALL SELECT 'keyless', count(*) FROM topic_records WHERE key IS NULL
UNION ALL SELECT 'large', count(*) FROM topic_records WHERE coalesce(octet_length(value), 0) > 4096
"""
