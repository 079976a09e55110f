"""How balanced are partitions when events are routed by the last four characters of the user key?

All events form one topic. Each event becomes a record keyed ``user-`` plus the
user id zero-padded to eight digits, with value ``prefix1-`` plus its
properties. Records are routed by the last four UTF-16 units of the key over
three partitions, numbered within each partition in (ts, event_id) order, and
every partition is profiled: records, distinct keys, value bytes, first and last
offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators.offsets import assign_offsets
from recordweave.operators.records import prefix_values
from recordweave.operators.routing import route_by_suffix
from recordweave.session import read_table

SUFFIX_PARTITION_BALANCE_SQL = """
WITH recs AS (
  SELECT event_id, ts,
         'user-' || lpad(CAST(user_id AS VARCHAR), 8, '0') AS key,
         'prefix1-' || coalesce(props, 'null') AS value
  FROM events
), hashed AS (
  SELECT *, 29791 * unicode(substr(key, length(key) - 3, 1)) + 961 * unicode(substr(key, length(key) - 2, 1))
          + 31 * unicode(substr(key, length(key) - 1, 1)) + unicode(substr(key, length(key), 1)) AS h
  FROM recs
), routed AS (
  SELECT *, CAST(xor(h, h >> 16) % 3 AS INTEGER) AS partition FROM hashed
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY partition ORDER BY ts, event_id) - 1 AS "offset" FROM routed
)
SELECT partition, count(*) AS records, count(DISTINCT key) AS distinct_keys,
       sum(octet_length(encode(value))) AS value_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM numbered GROUP BY partition
"""


def events_as_records(events: DataFrame) -> DataFrame:
    """Events as keyed text records of one topic: key ``user-%08d``, value the properties."""
    return events.select(
        "event_id",
        "ts",
        F.concat(F.lit("user-"), F.lpad(F.col("user_id").cast("string"), 8, "0")).alias("key"),
        F.col("props").alias("value"),
    )


def suffix_partition_balance(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per partition: records, distinct keys, value bytes and the first and last offset."""
    records = prefix_values(events_as_records(read_table(spark, base_dir, "events")))
    routed = route_by_suffix(records, n)
    numbered = assign_offsets(routed, order=("ts", "event_id"), group_cols=("partition",))
    return numbered.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
