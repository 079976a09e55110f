"""Streaming consumers of topic records.

Each handler writes a micro-batch under a folder named by its batch id with
overwrite, so a batch replayed after a failure rewrites the same output, and the
checkpoint commits the batch only after the handler returns: nothing is lost or
doubled across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordweave.functions.text import record_line, utf8_text
from recordweave.operators.routing import route_records
from recordweave.sources.formats import clustered


def record_lines(records: DataFrame) -> DataFrame:
    """``partition, offset, line`` with the record rendered as a text line."""
    return records.select("partition", "offset", record_line("partition", utf8_text("key"), "offset", utf8_text("value")).alias("line"))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def print_lines_handler(out_dir: str):
    """foreachBatch handler: lines as text files plus (partition, offset, line) rows, per batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = record_lines(batch)
        lines.write.mode("overwrite").parquet(batch_path(f"{out_dir}/rows", batch_id))
        lines.select("line").write.mode("overwrite").text(batch_path(f"{out_dir}/text", batch_id))

    return handle


def _before_batch(spark: SparkSession, path: str, schema: StructType | str, batch_id: int) -> DataFrame:
    """What earlier micro-batches stored; only the first may find nothing, later ones fail if it is gone."""
    return spark.read.schema(schema).parquet(path) if batch_id else spark.createDataFrame([], schema)


def min_batch_handler(out_dir: str, schema: StructType, threshold: int = 20):
    """foreachBatch handler that publishes pending records once at least ``threshold`` are pending.

    Pending rows are durable: after micro-batch ``b`` they are stored under
    ``pending/batch_id=b`` (possibly empty). Batch ``b`` reads the pending rows of
    ``b - 1``, adds its own and either publishes all of them under
    ``published/batch_id=b`` or stores them as pending. A replayed batch rewrites
    the same folders.
    """
    pending_schema = StructType(schema.fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _before_batch(spark, batch_path(f"{out_dir}/pending", batch_id - 1), pending_schema, batch_id)
        rows = before.unionByName(batch.select(*pending_schema.fieldNames())).persist()
        try:
            n = rows.count()
            if n >= threshold:
                rows.withColumn("rows_in_batch", F.lit(n).cast("long")).write.mode("overwrite").parquet(
                    batch_path(f"{out_dir}/published", batch_id)
                )
                spark.createDataFrame([], pending_schema).write.mode("overwrite").parquet(
                    batch_path(f"{out_dir}/pending", batch_id)
                )
            else:
                rows.write.mode("overwrite").parquet(batch_path(f"{out_dir}/pending", batch_id))
        finally:
            rows.unpersist()

    return handle


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published records with their batch id and batch size."""
    return spark.read.parquet(f"{out_dir}/published").select("batch_id", "partition", "offset", "rows_in_batch")


def decode_handler(out_dir: str, decode):
    """foreachBatch handler writing decoded rows, and malformed ones again to a quarantine folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            decoded.write.mode("overwrite").parquet(batch_path(f"{out_dir}/decoded", batch_id))
            decoded.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/quarantine", batch_id)
            )
        finally:
            decoded.unpersist()

    return handle


def route_and_write_handler(out_dir: str, counts):
    """foreachBatch handler routing outgoing records and appending them by topic and partition.

    Keyless records are spread round robin within the micro-batch; records with an
    invalid explicit partition go to the quarantine folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_records(batch, counts).persist()
        try:
            routed.where(F.col("rule") == "invalid").write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/quarantine", batch_id)
            )
            clustered(routed.where(F.col("rule") != "invalid").drop("rule"), "topic", "partition").write.mode("overwrite").partitionBy(
                "topic", "partition"
            ).parquet(batch_path(f"{out_dir}/topics", batch_id))
        finally:
            routed.unpersist()

    return handle


def snapshot_handler(out_dir: str):
    """foreachBatch handler for complete-mode aggregations: the latest full result replaces the last one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out_dir}/snapshots", batch_id))

    return handle


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result written by the highest committed batch."""
    snaps = spark.read.parquet(f"{out_dir}/snapshots")
    last = snaps.agg(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == last).drop("batch_id")


def partition_counts(stream: DataFrame) -> DataFrame:
    """Running records, value bytes and largest offset per topic partition (stateful aggregation)."""
    return stream.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.max("offset").alias("max_offset"),
    )


def keyless_records(ticks: DataFrame, topic: str, n: int, value: str, seq: str, time_col: str = "timestamp") -> DataFrame:
    """One keyless record with a constant value per tick; partition is the tick's sequence number modulo ``n``."""
    return ticks.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.col(seq), F.lit(n)).cast("int").alias("partition"),
        F.col(time_col).alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.lit(value), "UTF-8").alias("value"),
    )


def keyless_rate_stream(spark: SparkSession, topic: str, n: int, value: str = "ping", rows_per_second: int = 10) -> DataFrame:
    """An unbounded stream of one constant keyless value, spread round robin over ``n`` partitions."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return keyless_records(ticks, topic, n, value, seq="value")


def keyless_producer_handler(out_dir: str, topic: str, n: int, value: str, order: list[str]):
    """foreachBatch handler emitting one keyless constant record per arriving tick, round robin over ``n``.

    The cycle continues across micro-batches: each batch stores its row count, and
    a batch starts where the counts of all earlier batches end. A replayed batch
    reads the same earlier counts and rewrites the same output.
    """
    from recordweave.operators.sequencing import rank_within

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = _before_batch(spark, f"{out_dir}/counts", "rows long, batch_id long", batch_id)
        start = counts.where(F.col("batch_id") < batch_id).agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
        ticks = rank_within(batch.withColumn("_all", F.lit(0)), ["_all"], order, out="_seq", small_groups=True)
        out = keyless_records(ticks.withColumn("_seq", F.col("_seq") + start), topic, n, value, seq="_seq").persist()
        try:
            out.write.mode("overwrite").parquet(batch_path(f"{out_dir}/records", batch_id))
            spark.createDataFrame([(out.count(),)], "rows long").write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/counts", batch_id)
            )
        finally:
            out.unpersist()

    return handle




def ledger_handler(out_dir: str):
    """foreachBatch handler parsing landed control-A ledger files; bad lines go to quarantine."""
    from recordweave.plans.ledger import delimited_lines

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = delimited_lines(batch).persist()
        try:
            parsed.where(F.col("_good")).drop("_good").write.mode("overwrite").parquet(batch_path(f"{out_dir}/good", batch_id))
            parsed.where(~F.col("_good")).drop("_good").write.mode("overwrite").parquet(
                batch_path(f"{out_dir}/quarantine", batch_id)
            )
        finally:
            parsed.unpersist()

    return handle
