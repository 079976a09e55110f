"""Complete streaming consumers: a source folder, a consumer-group folder and an output folder.

Each function processes what has arrived in ``source``, in one micro-batch or in
several of at most ``files_per_batch`` files, commits its progress under
``group_dir`` and returns the output read back. Calling it again with the same
``group_dir`` resumes after the last committed batch; a new ``group_dir`` is an
independent consumer group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordweave.functions.text import record_line, utf8_text
from recordweave.plans.ledger import DELIMITED_FEED
from recordweave.plans.logs import decode_log_values
from recordweave.sources.landed_files import file_path
from recordweave.sources.topics import distinct_records
from recordweave.streaming import consumers as sc
from recordweave.streaming import positions
from recordweave.streaming.runner import run_available

RECORD_FIELDS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def record_stream(spark: SparkSession, source: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Landed records arriving as Parquet files in ``source``."""
    return spark.readStream.schema(schema).options(**_batch_limit(files_per_batch)).parquet(source)


def consume_lines(stream: DataFrame, group_dir: str, out_dir: str) -> DataFrame:
    """Every record rendered as a text line (text files plus ``partition, offset, line`` rows)."""
    run_available(stream, group_dir, sc.print_lines_handler(out_dir))
    return stream.sparkSession.read.parquet(f"{out_dir}/rows").select("partition", "offset", "line")


def consume_assigned(stream: DataFrame, partitions: list[int], group_dir: str) -> DataFrame:
    """Records of the assigned partitions as lines, from the group's recorded positions on.

    A repeated call continues at the positions of the last one; copies of a record are delivered together.
    """
    def lines(records: DataFrame) -> DataFrame:
        line = record_line("partition", utf8_text("key"), "offset", utf8_text("value"))
        return records.select("topic", "partition", "offset", line.alias("line"))

    assigned = stream.where(F.col("partition").isin(partitions))
    return positions.consume_from_positions(assigned, group_dir, lines).select("partition", "offset", "line")


def take_over_group(stream: DataFrame, group_dir: str) -> DataFrame:
    """Deliver every unread record of a group once and return what each partition's positions say.

    The group's positions are handed over before the first call (see :func:`recordweave.streaming.positions.hand_over`).
    """
    positions.consume_from_positions(stream, group_dir, distinct_records)
    return positions.recorded_positions(stream.sparkSession, group_dir)


def consume_min_batch(stream: DataFrame, group_dir: str, out_dir: str, threshold: int = 20) -> DataFrame:
    """Records published in batches of at least ``threshold``, pending rows kept durably in between."""
    schema = stream.select("topic", "partition", "offset").schema
    run_available(stream, group_dir, sc.min_batch_handler(out_dir, schema, threshold))
    return sc.published(stream.sparkSession, out_dir).select(
        F.col("batch_id").cast("long"), "partition", "offset", "rows_in_batch"
    )


def sink_records(stream: DataFrame, group_dir: str, sink: str) -> DataFrame:
    """Records copied into a Parquet file sink whose commit log makes every batch land exactly once."""
    run_available(stream.select(*RECORD_FIELDS), group_dir, sink_format="parquet", sink_path=sink)
    return stream.sparkSession.read.parquet(sink).select(*RECORD_FIELDS)


def decode_logs(stream: DataFrame, group_dir: str, out_dir: str) -> DataFrame:
    """Binary log records decoded; malformed ones also written to a quarantine folder."""
    run_available(stream, group_dir, sc.decode_handler(out_dir, decode_log_values))
    return stream.sparkSession.read.parquet(f"{out_dir}/decoded").select("partition", "offset", "log_id", "message", "error")


def partition_report(stream: DataFrame, group_dir: str, out_dir: str) -> DataFrame:
    """Running records, value bytes and largest offset per topic partition from checkpointed state."""
    run_available(sc.partition_counts(stream), group_dir, sc.snapshot_handler(out_dir), output_mode="complete")
    return sc.latest_snapshot(stream.sparkSession, out_dir).select("topic", "partition", "records", "value_bytes", "max_offset")


def route_and_write(stream: DataFrame, counts: Mapping[str, int], group_dir: str, out_dir: str) -> DataFrame:
    """Outgoing records routed per micro-batch and appended by topic and partition."""
    run_available(stream, group_dir, sc.route_and_write_handler(out_dir, counts))
    return stream.sparkSession.read.parquet(f"{out_dir}/topics").select("record_id", "topic", "key", "partition")


def keyless_producer(stream: DataFrame, topic: str, n: int, value: str, group_dir: str, out_dir: str) -> DataFrame:
    """One keyless constant record per arriving tick, round robin over ``n`` partitions across batches."""
    handler = sc.keyless_producer_handler(out_dir, topic, n, value, ["timestamp", "partition", "offset"])
    run_available(stream, group_dir, handler)
    return stream.sparkSession.read.parquet(f"{out_dir}/records").select("topic", "partition", "timestamp", "key", "value")


def ledger_file_stream(spark: SparkSession, files_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed ledger files as ``(path, body, landed_at)`` rows, one per file, as they arrive."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .options(**_batch_limit(files_per_batch))
        .load(files_glob)
        .select(
            F.regexp_extract(file_path(), r"(landing/.*)$", 1).alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
        .where(F.col("path").startswith(DELIMITED_FEED))
    )


def ingest_ledger(files: DataFrame, group_dir: str, out_dir: str) -> DataFrame:
    """Control-A ledger files parsed as they land; bad lines quarantined, each file processed once."""
    run_available(files, group_dir, sc.ledger_handler(out_dir))
    return files.sparkSession.read.parquet(f"{out_dir}/good").select("path", "id", "name", "amount", "active", "dt")
