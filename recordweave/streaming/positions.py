"""Consumers that start at recorded positions, not at what an earlier stream remembers.

A group's positions lie in its folder, next to what was delivered. Every run begins with fresh stream
progress, skips what lies below the positions and records new ones after each delivered batch. A
batch whose positions were never recorded does not count as delivered, so a run that stops in between
is repeated without doubles. As in Kafka, the stream hands out each partition in offset order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators.consumers import PARTITION_KEY
from recordweave.streaming.runner import run_available

POSITION_SCHEMA = "topic string, partition int, position long, delivered long, run string, batch_id long"
HAND_OVER = "hand-over"


def hand_over(positions: DataFrame, group_dir: str) -> None:
    """Record the ``topic, partition, position`` at which the group's first run starts; others are read from the beginning."""
    start = positions.select(*PARTITION_KEY, "position", F.lit(0).cast("long").alias("delivered"))
    start.write.mode("errorifexists").parquet(f"{group_dir}/positions/run={HAND_OVER}/batch_id=0")


def _recorded(spark: SparkSession, group_dir: str) -> DataFrame:
    return spark.read.schema(POSITION_SCHEMA).parquet(f"{group_dir}/positions")


def recorded_positions(spark: SparkSession, group_dir: str) -> DataFrame:
    """``topic, partition, start_position, delivered, position`` of every partition seen so far or handed over."""
    first = F.max(F.when(F.col("run") == HAND_OVER, F.col("position")))
    return _recorded(spark, group_dir).groupBy(*PARTITION_KEY).agg(first.alias("start_position"), F.sum("delivered").alias("delivered"), F.max("position").alias("position"))


def _deliver_handler(group_dir: str, run: str, render: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, place = batch.sparkSession, f"run={run}/batch_id={batch_id}"
        # A repeated batch must not see what its own first attempt recorded.
        earlier = _recorded(spark, group_dir).where(~((F.col("run") == run) & (F.col("batch_id") >= batch_id)))
        earlier = earlier.groupBy(*PARTITION_KEY).agg(F.max("position").alias("_position"))
        # One row per partition of the topics.
        rows = batch.join(F.broadcast(earlier), PARTITION_KEY, "left")
        unread = F.col("_position").isNull() | (F.col("offset") >= F.col("_position"))
        delivered = render(rows.where(unread).drop("_position"))
        delivered.write.mode("overwrite").parquet(f"{group_dir}/delivered/{place}")
        counts = spark.read.parquet(f"{group_dir}/delivered/{place}").groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("delivered"))
        seen = rows.groupBy(*PARTITION_KEY).agg(F.greatest(F.max("_position"), F.max("offset") + 1).alias("position"))
        seen = seen.join(F.broadcast(counts), PARTITION_KEY, "left").fillna(0, ["delivered"])
        seen.select(*PARTITION_KEY, "position", "delivered").write.mode("overwrite").parquet(f"{group_dir}/positions/{place}")

    return handle


def consume_from_positions(stream: DataFrame, group_dir: str, render: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Deliver what ``stream`` holds at or above the group's positions and return all rows delivered so far.

    ``render`` turns unread records into the rows to deliver and keeps their topic and partition.
    """
    run = uuid.uuid4().hex[:12]
    run_available(stream, f"{group_dir}/progress/{run}", _deliver_handler(group_dir, run, render))
    return delivered_rows(stream.sparkSession, group_dir)


def delivered_rows(spark: SparkSession, group_dir: str) -> DataFrame:
    """The rows of all batches whose positions are recorded."""
    done = F.broadcast(_recorded(spark, group_dir).select("run", "batch_id").distinct())
    rows = spark.read.parquet(f"{group_dir}/delivered")
    return rows.join(done, ["run", "batch_id"], "left_semi").drop("run", "batch_id")
