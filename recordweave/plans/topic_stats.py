"""Profiles of landed topics and their partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.operators import topic_stats
from recordweave.operators.sequencing import previous_distinct_within, running_max_before
from recordweave.plans.layout import TOPIC_PARTITIONS
from recordweave.session import job_dir, read_table
from recordweave.sources.formats import clustered
from recordweave.sources.topics import distinct_records


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def topic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic over distinct records: records, distinct and null keys, value bytes, time range."""
    # Only the value's length travels through the deduplication shuffle, not its bytes.
    df = distinct_records(
        _records(spark, base_dir).select(
            "topic", "partition", "offset", "key", F.octet_length("value").alias("value_len"), "timestamp"
        )
    )
    return df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.coalesce(F.sum("value_len"), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


TOPIC_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_records)
SELECT topic, count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM d GROUP BY topic
"""


def partition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every partition of every topic of the layout, empty ones included: counts, bytes, offset range."""
    partitions = topic_stats.layout_partitions(spark, TOPIC_PARTITIONS)
    return topic_stats.partition_report(_records(spark, base_dir), partitions)


PARTITION_REPORT_SQL = """
WITH layout(topic, n) AS (VALUES ('web-clicks', 6), ('payments', 3), ('svc-logs', 4), ('iot-telemetry', 12),
                                 ('inventory-updates', 3), ('heartbeat', 2), ('audit-trail', 1)),
parts AS (SELECT topic, CAST(p AS INTEGER) AS partition FROM layout, range(n) t(p)),
stats AS (SELECT topic, partition, count(*) AS records, count(DISTINCT key) AS distinct_keys,
                 coalesce(sum(octet_length(value)), 0) AS value_bytes, min("offset") AS min_offset, max("offset") AS max_offset
          FROM topic_records GROUP BY topic, partition)
SELECT p.topic, p.partition, coalesce(records, 0) AS records, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(value_bytes, 0) AS value_bytes, min_offset, max_offset
FROM parts p LEFT JOIN stats s ON p.topic = s.topic AND p.partition = s.partition
"""


def replay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, replayed copies and producer retries.

    A retry is a distinct record whose key and value bytes both equal those of the
    record at the next lower distinct offset of its partition (null equals null).
    Copies share their offset, so one range-split window over the raw rows finds
    both the copies and each record's predecessor: no separate deduplication.
    Keys and values are compared by two 64-bit hashes, so their bytes stay out of the shuffle.
    """
    record = [F.col("key").isNull(), F.col("key"), F.col("value").isNull(), F.col("value")]
    digests = [F.xxhash64(F.lit(seed), *record).alias(f"digest{seed}") for seed in (1, 2)]
    df = _records(spark, base_dir).select("topic", "partition", "offset", *digests)
    # Groups are topic partitions, bounded by the cluster's partition count: their tables are broadcast.
    with_prev = previous_distinct_within(
        df, ["topic", "partition"], "offset", ["digest1", "digest2"], out="prev", first_col="first",
        small_groups=True, sizing=df.select("topic", "partition", "offset"),
    )
    retry = (
        F.col("first")
        & F.col("prev").isNotNull()
        & (F.col("digest1") == F.col("prev.digest1"))
        & (F.col("digest2") == F.col("prev.digest2"))
    )
    return with_prev.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("first").alias("distinct_offsets"),
        (F.count(F.lit(1)) - F.count_if("first")).alias("replayed"),
        F.count_if(retry).alias("retries"),
    )


REPLAY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value FROM topic_records),
l AS (SELECT *, lag(key) OVER w AS pk, lag(value) OVER w AS pv, lag("offset") OVER w AS po
      FROM d WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")),
r AS (SELECT topic, partition, count(*) FILTER (WHERE po IS NOT NULL AND key IS NOT DISTINCT FROM pk
                                                AND value IS NOT DISTINCT FROM pv) AS retries
      FROM l GROUP BY topic, partition),
c AS (SELECT topic, partition, count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets
      FROM topic_records GROUP BY topic, partition)
SELECT c.topic, c.partition, rows, distinct_offsets, rows - distinct_offsets AS replayed, coalesce(retries, 0) AS retries
FROM c LEFT JOIN r ON c.topic = r.topic AND c.partition = r.partition
"""


def hot_keys_per_partition(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per topic partition, the ``k`` keys with most distinct records (ties by key bytes)."""
    df = distinct_records(_records(spark, base_dir).select("topic", "partition", "offset", "key")).where(
        F.col("key").isNotNull()
    )
    counts = df.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic", "partition").orderBy(F.col("records").desc(), F.col("key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", "partition", F.col("rank").cast("int").alias("rank"), utf8_text("key").alias("key"), "records")
    )


def late_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records created before the latest create time already seen at lower offsets of their partition."""
    raw = _records(spark, base_dir).select("topic", "partition", "offset", "timestamp")
    # Copies share their offset: the window marks one row per offset instead of a deduplication shuffle.
    seen = running_max_before(
        raw, ["topic", "partition"], "offset", "timestamp", out="seen", small_groups=True, first_col="first"
    )
    return seen.where(F.col("first") & F.col("seen").isNotNull() & (F.col("timestamp") < F.col("seen"))).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        (F.unix_micros("seen") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


LATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM topic_records),
s AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d)
SELECT topic, partition, "offset", timestamp, epoch_us(seen) - epoch_us(timestamp) AS lateness_us
FROM s WHERE seen IS NOT NULL AND timestamp < seen
"""


def largest_records(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` distinct records with the largest values, in a total order (null value = 0 bytes)."""
    df = distinct_records(
        _records(spark, base_dir).select(
            "topic", "partition", "offset", F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("value_bytes")
        )
    )
    order = [F.col("value_bytes").desc(), F.col("topic"), F.col("partition"), F.col("offset")]
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "topic", "partition", "offset", "value_bytes"
    )


LARGEST_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
                  coalesce(octet_length(value), 0) AS value_bytes FROM topic_records)
SELECT CAST(row_number() OVER (ORDER BY value_bytes DESC, topic, partition, "offset") AS INTEGER) AS rank,
       topic, partition, "offset", value_bytes
FROM d ORDER BY value_bytes DESC, topic, partition, "offset" LIMIT 100
"""


def approx_distinct_keys(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic partition: exact record count and a HyperLogLog++ estimate of distinct keys."""
    return (
        _records(spark, base_dir)
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("records"), F.approx_count_distinct("key", rsd).alias("approx_keys"))
    )


def value_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: count of non-null values and approximate 50th, 90th and 99th percentile of their size."""
    df = _records(spark, base_dir).where(F.col("value").isNotNull()).select(
        "topic", F.octet_length("value").alias("size")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "topic",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_heavy_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed records, with their record counts.

    Counts per (topic, key) are combined map-side, so a hot key costs no more than
    any other; the topic totals are a tiny table joined back.
    """
    df = _records(spark, base_dir).where(F.col("key").isNotNull()).select("topic", "key")
    per_key = df.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("approx_records"))
    # One row per topic: broadcast, so the per-key counts are never shuffled by topic.
    totals = F.broadcast(per_key.groupBy("topic").agg(F.sum("approx_records").alias("n")))
    return (
        per_key.join(totals, on="topic")
        .where(F.col("approx_records") >= F.col("n") * F.lit(share))
        .select("topic", utf8_text("key").alias("key"), "approx_records")
    )


def column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per outbox column: rows, nulls, min and max as text, approximate distinct count.

    All statistics come from a single aggregation pass over the table.
    """
    df = read_table(spark, base_dir, "outbox_records")
    cols = ["record_id", "topic", "key", "value", "partition", "created_at"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
            F.approx_count_distinct(c, 0.01).alias(f"{c}__approx"),
        ]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__approx").alias("approx_distinct"),
            )
            for c in cols
        ]
    )
    return one.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column_name", "rows", "nulls", "min_value", "max_value", "approx_distinct"
    )


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: distinct offsets, offset range, offsets missing inside it and number of gaps.

    A gap is a pair of neighbouring distinct offsets more than one apart, such as
    left by compaction or by transaction markers.
    """
    raw = _records(spark, base_dir).select("topic", "partition", "offset")
    with_prev = previous_distinct_within(
        raw, ["topic", "partition"], "offset", ["offset"], out="prev", first_col="first", small_groups=True
    )
    distinct = F.count_if("first")
    return with_prev.groupBy("topic", "partition").agg(
        distinct.alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - distinct).alias("missing_offsets"),
        F.count_if(F.col("first") & (F.col("offset") - F.col("prev.offset") > 1)).alias("gaps"),
    )


OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS p FROM d)
SELECT topic, partition, count(*) AS distinct_offsets, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE "offset" - p > 1) AS gaps
FROM l GROUP BY topic, partition
"""


def header_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic over distinct records: header use and header names that repeat exactly or only differ in case.

    ``repeated_names`` counts records in which some header name occurs twice;
    ``case_conflicts`` counts records holding two names equal except for letter case.
    """
    df = distinct_records(_records(spark, base_dir).select("topic", "partition", "offset", "headers"))
    names = F.transform(F.coalesce("headers", F.array().cast("array<struct<key:string,value:binary>>")), lambda h: h["key"])
    distinct = F.size(F.array_distinct(names))
    folded = F.size(F.array_distinct(F.transform(names, lambda n: F.lower(n))))
    return df.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size(names) > 0).alias("with_headers"),
        F.coalesce(F.sum(F.size(names)), F.lit(0)).cast("long").alias("headers"),
        F.count_if(F.size(names) > distinct).alias("repeated_names"),
        F.count_if(distinct > folded).alias("case_conflicts"),
    )


HEADER_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic,
                  list_transform(coalesce(headers, []), lambda h: h.key) AS names FROM topic_records),
n AS (SELECT topic, names, len(list_distinct(names)) AS dn,
             len(list_distinct(list_transform(names, lambda x: lower(x)))) AS fn FROM d)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE len(names) > 0) AS with_headers,
       coalesce(sum(len(names)), 0) AS headers,
       count(*) FILTER (WHERE len(names) > dn) AS repeated_names,
       count(*) FILTER (WHERE dn > fn) AS case_conflicts
FROM n GROUP BY topic
"""


def split_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of a topic whose records landed in more than one partition, with partitions and record counts.

    Key routing keeps a key's records in one partition and so in order; a key seen
    in several partitions points at a partitioner change, a resize or explicit
    partitions overriding the key. Distinct records count once.
    """
    df = distinct_records(_records(spark, base_dir).select("topic", "partition", "offset", "key")).where(
        F.col("key").isNotNull()
    )
    per_key = df.groupBy("topic", "key").agg(
        F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return per_key.where(F.col("partitions") > 1).select(
        "topic", utf8_text("key").alias("key"), "partitions", "records"
    )


SPLIT_KEYS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, key FROM topic_records WHERE key IS NOT NULL),
k AS (SELECT topic, key, count(DISTINCT partition) AS partitions, count(*) AS records FROM d GROUP BY topic, key)
SELECT topic, decode(key) AS key, partitions, records FROM k WHERE partitions > 1
"""


def store_key_sketches(records: DataFrame, path: str, log_entries: int = 14) -> DataFrame:
    """Add one summary of the distinct keys per topic and UTC day of ``records`` to the table at ``path``.

    A summary keeps at most 2**``log_entries`` hashes (128 KB by default), estimates within about 2 %, and does not
    depend on the order or number of copies of the records. ``path`` is partitioned by day; ``records`` must hold whole days.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    keyed = records.where(F.col("key").isNotNull()).select("topic", day.alias("day"), "key")
    sketches = keyed.groupBy("day", "topic").agg(F.theta_sketch_agg("key", log_entries).alias("keys"))
    clustered(sketches, "day").write.mode("append").partitionBy("day").parquet(path)
    return records.sparkSession.read.schema("topic string, keys binary, day date").parquet(path)


def weekly_reach(sketches: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct keys per topic of each stored day and of the seven days that end with it, from the stored summaries alone."""
    spread = sketches.select("topic", "keys", F.col("day").alias("active"), F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"))
    own = F.col("active") == F.col("day")
    merged = spread.groupBy("topic", "day").agg(
        F.theta_union_agg(F.when(own, F.col("keys")), log_entries).alias("one"), F.theta_union_agg("keys", log_entries).alias("seven"), F.max(own).alias("present")
    )
    return merged.where("present").select("topic", "day", F.theta_sketch_estimate("one").alias("keys_1d"), F.theta_sketch_estimate("seven").alias("keys_7d"))


def weekly_active_keys(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct users, accounts or devices that each topic saw per day and over the past seven days, within 5 %."""
    return weekly_reach(store_key_sketches(_records(spark, base_dir), out_dir or job_dir(spark, "weekly_active_keys")))
