"""Reading and writing real topics through Spark's Kafka source and sink.

The jobs in this package run on landed topic tables with the Kafka source's
columns, so the same operators apply to a Kafka DataFrame unchanged. These
helpers build the source and sink options, turn a consumer group's committed
positions into ``startingOffsets`` and fail clearly when the Kafka connector is
not on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Kafka's special offsets in startingOffsets: -2 is the earliest offset, -1 the latest.
EARLIEST = -2
LATEST = -1


def kafka_options(
    servers: str,
    subscribe: Iterable[str] | None = None,
    pattern: str | None = None,
    assign: Mapping[str, Iterable[int]] | None = None,
    starting_offsets: str | None = None,
    compression: str | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options for the Kafka source or sink; exactly one of subscribe, pattern and assign for a source."""
    opts = {"kafka.bootstrap.servers": servers}
    chosen = [x for x in (subscribe, pattern, assign) if x is not None]
    if len(chosen) > 1:
        raise ValueError("give at most one of subscribe, pattern and assign")
    if subscribe is not None:
        opts["subscribe"] = ",".join(subscribe)
    if pattern is not None:
        opts["subscribePattern"] = pattern
    if assign is not None:
        opts["assign"] = json.dumps({t: sorted(ps) for t, ps in assign.items()}, sort_keys=True)
    if starting_offsets is not None:
        opts["startingOffsets"] = starting_offsets
    if compression is not None:
        opts["kafka.compression.type"] = compression
    opts.update(extra)
    return opts


def starting_offsets(positions: Iterable[tuple[str, int, int | None]], reset: str = "earliest") -> str:
    """``startingOffsets`` JSON from (topic, partition, position) rows of one consumer group.

    A partition without a position starts at the earliest or latest offset; with
    reset ``none`` it is an error naming the partitions.
    """
    if reset not in ("earliest", "latest", "none"):
        raise ValueError(f"unknown reset policy {reset!r}")
    out: dict[str, dict[str, int]] = {}
    missing = []
    for topic, partition, position in positions:
        if position is None:
            if reset == "none":
                missing.append(f"{topic}-{partition}")
                continue
            position = EARLIEST if reset == "earliest" else LATEST
        out.setdefault(topic, {})[str(partition)] = int(position)
    if missing:
        raise RuntimeError(f"no committed position for partitions {', '.join(sorted(missing))} and reset is 'none'")
    return json.dumps(out, sort_keys=True)


def _require_kafka(err: Exception) -> None:
    """Re-raise ``err``, as a clear message when the Kafka data source is missing."""
    if "kafka" in str(err).lower() and "data source" in str(err).lower():
        raise RuntimeError(
            "the Kafka connector (spark-sql-kafka) is not on the classpath; add it with spark.jars.packages"
        ) from err
    raise err


def read_kafka(spark: SparkSession, options: Mapping[str, str], streaming: bool = True) -> DataFrame:
    """Records of Kafka topics as a streaming (or bounded) DataFrame in the record schema."""
    reader = spark.readStream if streaming else spark.read
    try:
        return reader.format("kafka").options(**options).load()
    except Exception as err:
        _require_kafka(err)


def write_kafka(df: DataFrame, options: Mapping[str, str], checkpoint: str | None = None):
    """Append records (``key``, ``value``, optional ``topic``, ``partition``, ``headers``) to Kafka.

    A streaming DataFrame needs ``checkpoint``; the started query is returned.
    """
    try:
        if df.isStreaming:
            return df.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint).start()
        df.write.format("kafka").options(**options).save()
        return None
    except Exception as err:
        _require_kafka(err)
