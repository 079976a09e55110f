"""Reading landed topic tables in the record schema.

A topic table has the columns of Spark's Kafka source: ``topic, partition,
offset, timestamp, timestampType, key, value, headers``. Filters on ``topic``
and ``partition`` are plain predicates, so Parquet row-group statistics (and
folder pruning for a table laid out by topic and partition) skip what is not
read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "headers"]


def read_topic(records: DataFrame, topic: str) -> DataFrame:
    """Every record of one topic, matched exactly and case-sensitively; copies kept."""
    return records.where(F.col("topic") == F.lit(topic))


def read_topics(records: DataFrame, topics: Iterable[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Records of a list of topics, or of every topic whose whole name matches ``pattern``."""
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    if topics is not None:
        return records.where(F.col("topic").isin(list(topics)))
    return records.where(F.col("topic").rlike(rf"^(?:{pattern})\z"))


def read_partitions(records: DataFrame, topic: str, partitions: Iterable[int]) -> DataFrame:
    """Records of the listed partitions of one topic; unknown numbers simply match nothing."""
    return records.where((F.col("topic") == F.lit(topic)) & F.col("partition").isin(list(partitions)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows sharing these are replayed copies."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def generate_records(spark, topic: str, n: int) -> DataFrame:
    """``n`` keyed text records of one topic: key ``i`` and value ``<topic>-i`` for i in 0..n-1."""
    ids = spark.range(n)
    return ids.select(
        F.lit(topic).alias("topic"),
        F.col("id").cast("string").alias("key"),
        F.concat(F.lit(f"{topic}-"), F.col("id").cast("string")).alias("value"),
    )
