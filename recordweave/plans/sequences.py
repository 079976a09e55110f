"""Per-key results over ordered values: majority, mode, non-adjacent totals, best fill, recent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.operators import folds
from recordweave.session import read_table
from recordweave.sources.topics import distinct_records

_HOUR_US = 3_600_000_000


def majority_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the order status held by strictly more than half of its orders, if any."""
    orders = read_table(spark, base_dir, "orders").select("o_custkey", "o_orderstatus")
    return folds.majority(orders, ["o_custkey"], "o_orderstatus", out="majority_status")


MAJORITY_VALUE_SQL = """
WITH c AS (SELECT o_custkey, o_orderstatus, count(*) AS n FROM orders GROUP BY ALL),
t AS (SELECT o_custkey, sum(n) FILTER (WHERE o_orderstatus IS NOT NULL) AS total,
             max(n) FILTER (WHERE o_orderstatus IS NOT NULL) AS top,
             arg_max(o_orderstatus, n) FILTER (WHERE o_orderstatus IS NOT NULL) AS cand
      FROM c GROUP BY o_custkey)
SELECT o_custkey, CASE WHEN 2 * top > total THEN cand END AS majority_status FROM t
"""


def most_frequent_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the most frequent event type; ties go to the type whose last occurrence is earliest."""
    events = read_table(spark, base_dir, "events").select("user_id", "event_type", "event_id")
    return folds.most_frequent(events, ["user_id"], "event_type", "event_id", out="top_event_type")


MOST_FREQUENT_VALUE_SQL = """
WITH c AS (SELECT user_id, event_type, count(*) AS n, max(event_id) AS last FROM events GROUP BY ALL)
SELECT user_id, arg_min(event_type, (-n, last, event_type)) FILTER (WHERE event_type IS NOT NULL) AS top_event_type
FROM c GROUP BY user_id
"""


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct payment records with the account (key text) and amount in cents (0 when unreadable)."""
    amount = F.get_json_object(utf8_text("value"), "$.amount_cents").try_cast("long")
    rows = (
        read_table(spark, base_dir, "topic_records")
        .where(F.col("topic") == "payments")
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            utf8_text("key").alias("account"),
            F.coalesce(amount, F.lit(0).cast("long")).alias("x"),
        )
    )
    return distinct_records(rows).select("account", "timestamp", "partition", "offset", "x")


def max_nonadjacent_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, the best total of payments with no two neighbouring payments chosen."""
    return folds.max_nonadjacent_sum(
        payments(spark, base_dir), ["account"], "x", ["timestamp", "partition", "offset"], out="best"
    )


def max_nonadjacent_sum_circular(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, the best non-adjacent total over the 24 hours of the day, hour 23 next to hour 0."""
    p = payments(spark, base_dir).withColumn(
        "hour", F.pmod(F.floor(F.unix_micros("timestamp") / F.lit(_HOUR_US)), F.lit(24)).cast("int")
    )
    hourly = p.groupBy("account", "hour").agg(F.sum("x").alias("x"))
    per_account = hourly.groupBy("account").agg(F.map_from_entries(F.collect_list(F.struct("hour", "x"))).alias("_h"))
    day = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.element_at("_h", h), F.lit(0).cast("long")))
    return per_account.select("account", folds.circular_nonadjacent_sum(day).alias("best"))


def best_fill(spark: SparkSession, base_dir: str, capacity: int = 100) -> DataFrame:
    """Per order, the largest total line quantity fitting within ``capacity``, each line used once."""
    lines = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_quantity")
    return folds.best_fill(lines, ["l_orderkey"], "l_quantity", capacity, out="best")


BEST_FILL_SQL = """
WITH RECURSIVE items AS (
  SELECT l_orderkey, CAST(l_quantity AS BIGINT) AS w,
         row_number() OVER (PARTITION BY l_orderkey ORDER BY l_quantity) AS i
  FROM lineitem WHERE l_quantity IS NOT NULL
), reach(l_orderkey, i, s) AS (
  SELECT DISTINCT l_orderkey, 0::BIGINT, 0::BIGINT FROM lineitem
  UNION
  SELECT r.l_orderkey, it.i, r.s + CASE WHEN t.take AND r.s + it.w <= 100 THEN it.w ELSE 0 END
  FROM reach r JOIN items it ON it.l_orderkey = r.l_orderkey AND it.i = r.i + 1
  CROSS JOIN (VALUES (true), (false)) t(take)
)
SELECT l_orderkey, max(s) AS best FROM reach GROUP BY l_orderkey
"""


def recent_distinct_items(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per web-click user, the ``k`` most recently used distinct items, newest first."""
    # Copies of a record leave the last use of an item as it is.
    uses = (
        read_table(spark, base_dir, "topic_records")
        .where(F.col("topic") == "web-clicks")
        .select(
            "partition",
            "offset",
            "timestamp",
            utf8_text("key").alias("key"),
            F.get_json_object(utf8_text("value"), "$.k").alias("item"),
        )
    )
    return folds.recent_distinct(uses.where(F.col("item").isNotNull()), ["key"], "item", ["timestamp", "partition", "offset"], k)
