"""Record-level jobs over landed topic records and outgoing (outbox) records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.hashing import spread_hash
from recordweave.functions.text import utf8_text
from recordweave.operators import records as rec
from recordweave.operators import routing
from recordweave.operators.codec import FlaggedLengthCodec
from recordweave.operators.codec import apply_codec as run_codec
from recordweave.plans.layout import OUTGOING_PARTITIONS
from recordweave.session import job_dir, read_table
from recordweave.sources import topics

RECORD_KEY_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def _outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "outbox_records")


def read_topic(spark: SparkSession, base_dir: str, topic: str = "web-clicks") -> DataFrame:
    """Every landed record of one topic in the record schema, copies included."""
    return topics.read_topic(_records(spark, base_dir), topic).select(*topics.RECORD_COLUMNS)


READ_TOPIC_SQL = "SELECT * FROM topic_records WHERE topic = 'web-clicks'"


def read_topics_matching(
    spark: SparkSession, base_dir: str, pattern: str | None = "web-.*|audit-.*", topic_list: Sequence[str] | None = None
) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern`` (or of ``topic_list``)."""
    df = _records(spark, base_dir)
    sel = topics.read_topics(df, topics=topic_list) if topic_list is not None else topics.read_topics(df, pattern=pattern)
    return sel.select(*RECORD_KEY_COLUMNS)


READ_TOPICS_MATCHING_SQL = """
SELECT topic, partition, "offset", key, value FROM topic_records
WHERE regexp_full_match(topic, 'web-.*|audit-.*')
"""


def read_partitions(
    spark: SparkSession, base_dir: str, topic: str = "iot-telemetry", partitions: Sequence[int] = (0, 1, 10)
) -> DataFrame:
    """Records of a fixed set of partitions of one topic."""
    return topics.read_partitions(_records(spark, base_dir), topic, partitions).select(*RECORD_KEY_COLUMNS)


READ_PARTITIONS_SQL = """
SELECT topic, partition, "offset", key, value FROM topic_records
WHERE topic = 'iot-telemetry' AND partition IN (0, 1, 10)
"""


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records with UTF-8 text keys and values instead of bytes."""
    df = _records(spark, base_dir).select("topic", "partition", "offset", "timestamp", "key", "value")
    return rec.decode_records(df)


def encode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing records with UTF-8 byte keys and values, ready for a topic sink."""
    return rec.encode_records(_outbox(spark, base_dir).select("record_id", "topic", "key", "value"))


ENCODE_RECORDS_SQL = "SELECT record_id, topic, encode(key) AS key, encode(value) AS value FROM outbox_records"


def prefix_values(spark: SparkSession, base_dir: str, prefix: str = rec.DEFAULT_PREFIX) -> DataFrame:
    """Outgoing records with every value prefixed (null value as ``prefix + 'null'``)."""
    return rec.prefix_values(_outbox(spark, base_dir), prefix)


PREFIX_VALUES_SQL = """
SELECT record_id, topic, key, 'prefix1-' || coalesce(value, 'null') AS value, partition, created_at, headers
FROM outbox_records
"""


def hash_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing records with the 32-bit spread hash of their key (0 for null)."""
    return _outbox(spark, base_dir).select("record_id", "key", spread_hash("key").alias("key_hash"))


def route_by_suffix(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Partition of each outgoing record by the last four UTF-16 units of its key."""
    df = _outbox(spark, base_dir).select("record_id", "key")
    return routing.route_by_suffix(df, n)


def route_by_key(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Partition of each outgoing record by the spread hash of its whole key."""
    return routing.route_by_key(_outbox(spark, base_dir).select("record_id", "key"), n)


def route_round_robin(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Keyless outgoing records, over all topics, spread cyclically by record_id over ``n`` partitions."""
    keyless = _outbox(spark, base_dir).where(F.col("key").isNull()).select("record_id")
    return routing.route_round_robin(keyless, n, order="record_id")


ROUTE_ROUND_ROBIN_SQL = """
SELECT record_id, CAST((row_number() OVER (ORDER BY record_id) - 1) % 3 AS INTEGER) AS partition
FROM outbox_records WHERE key IS NULL
"""


def route_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outgoing record's partition and the rule that chose it: explicit, key, round_robin or invalid."""
    df = _outbox(spark, base_dir).select("record_id", "topic", "key", "partition")
    return routing.route_records(df, OUTGOING_PARTITIONS).select("record_id", "topic", "partition", "rule")


def key_code_points(df: DataFrame) -> Column:
    """Routing rule used as the default example: the number of Unicode code points of the key."""
    return F.char_length(F.col("key"))


def route_with_rule(spark: SparkSession, base_dir: str, n: int = 4, rule=key_code_points) -> DataFrame:
    """Partition from a user-supplied rule, reduced modulo ``n``; a null rule result gives null."""
    return routing.route_with(_outbox(spark, base_dir).select("record_id", "key"), rule, n)


ROUTE_WITH_RULE_SQL = """
SELECT record_id, key, CAST(length(key) % 4 AS INTEGER) AS partition FROM outbox_records
"""


def resize_impact(spark: SparkSession, base_dir: str, old_n: int = 3, new_n: int = 4) -> DataFrame:
    """Keys and records per (old, new) partition pair when a topic grows under key hashing."""
    return routing.resize_impact(_outbox(spark, base_dir).select("key"), old_n, new_n)


def sample_bucket(spark: SparkSession, base_dir: str, x: int = 1, y: int = 4) -> DataFrame:
    """Bucket ``x`` of ``y`` by the spread hash of the key: a repeatable sample (null and "" hash to 0)."""
    df = _outbox(spark, base_dir).select("record_id", "key")
    return df.where(F.pmod(spread_hash("key"), F.lit(y)) == F.lit(x - 1))


def sample_rows(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each landed record kept independently with probability ``fraction``; repeatable for a seed."""
    return _records(spark, base_dir).select(*RECORD_KEY_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)


def select_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declined payments: partition, offset, value text and the name of the file each row came from."""
    df = _records(spark, base_dir)
    value = utf8_text("value")
    return df.where((F.col("topic") == "payments") & value.contains('"status":"declined"')).select(
        "partition", "offset", value.alias("value"), F.col("_metadata.file_name").alias("source_file")
    )


def explode_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per header entry of every landed record; records without headers give one null row."""
    return rec.explode_headers(_records(spark, base_dir))


def format_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed records as text lines; the lines are also exported as text files."""
    lines = rec.format_records(_records(spark, base_dir))
    target = out_dir or job_dir(spark, "format_records")
    lines.select("line").write.mode("errorifexists").text(target)
    return lines


def apply_chain_steps() -> list[rec.Step]:
    """The example chain: prefix ``1-``, upper-case values of at most 64 characters, prefix ``2-``."""
    return [
        lambda v: (F.lit(True), F.concat(F.lit("1-"), F.coalesce(v, F.lit("null")))),
        lambda v: (F.char_length(v) <= 64, F.upper(v)),
        lambda v: (F.lit(True), F.concat(F.lit("2-"), F.coalesce(v, F.lit("null")))),
    ]


def apply_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing values through the example chain, with the number of failed steps per record."""
    df = _outbox(spark, base_dir).select("record_id", "value")
    return rec.apply_chain(df, apply_chain_steps())


APPLY_CHAIN_SQL = """
WITH s1 AS (SELECT record_id, '1-' || coalesce(value, 'null') AS v FROM outbox_records)
SELECT record_id,
       '2-' || CASE WHEN length(v) <= 64 THEN upper(v) ELSE v END AS value,
       CAST(CASE WHEN length(v) <= 64 THEN 0 ELSE 1 END AS INTEGER) AS failed_steps
FROM s1
"""


def apply_codec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing key and value encoded with the flagged length row format and decoded back."""
    df = _outbox(spark, base_dir)
    return run_codec(df, FlaggedLengthCodec(), ["key", "value"], keep=["record_id"])


APPLY_CODEC_SQL = """
SELECT record_id, key, value,
       CAST(10 + coalesce(octet_length(encode(key)), 0) + coalesce(octet_length(encode(value)), 0) AS INTEGER) AS encoded_bytes
FROM outbox_records
"""


def union_outgoing_landed(spark: SparkSession, base_dir: str, topic: str = "web-clicks") -> DataFrame:
    """Landed and outgoing records of one topic in one table, matched by column name."""
    landed = rec.decode_records(
        _records(spark, base_dir).where(F.col("topic") == topic).select("topic", "partition", "offset", "key", "value")
    ).withColumn("source", F.lit("landed"))
    outgoing = (
        _outbox(spark, base_dir)
        .where(F.col("topic") == topic)
        .select("topic", "partition", F.lit(None).cast("long").alias("offset"), "key", "value")
        .withColumn("source", F.lit("outbox"))
    )
    return landed.unionByName(outgoing).select("source", "topic", "partition", "offset", "key", "value")


def dedupe_landed_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed records without replayed copies, one per (topic, partition, offset), written as a clean table."""
    clean = topics.distinct_records(_records(spark, base_dir))
    target = out_dir or job_dir(spark, "dedupe_landed_records")
    clean.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


DEDUPE_LANDED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records
"""
