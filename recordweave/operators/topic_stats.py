"""Profiles of topic partitions and topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def layout_partitions(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Every (topic, partition) of a layout, including partitions that hold no data."""
    rows = [(t, p) for t, n in counts.items() for p in range(n)]
    schema = StructType([StructField("topic", StringType(), False), StructField("partition", IntegerType(), False)])
    return spark.createDataFrame(rows, schema)


def partition_report(records: DataFrame, partitions: DataFrame | None = None) -> DataFrame:
    """Records, distinct non-null keys, value bytes and offset range per (topic, partition).

    Copies count as records. With ``partitions`` (every partition of a layout),
    partitions without rows appear with zero counts and null offsets.
    """
    stats = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    if partitions is None:
        return stats
    return (
        F.broadcast(partitions)
        .join(stats, on=["topic", "partition"], how="left")
        .select(
            "topic",
            "partition",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
            F.coalesce("value_bytes", F.lit(0)).cast("long").alias("value_bytes"),
            "min_offset",
            "max_offset",
        )
    )
