"""Jobs that follow users, keys and requests through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.operators import timelines
from recordweave.operators.folds import FOLD_ROWS
from recordweave.operators.sequencing import DEFAULT_ROWS_PER_RANGE, running_max_before, running_totals_before
from recordweave.session import job_dir, materialize, read_table
from recordweave.sources.topics import distinct_records, read_topic

RECORD_ORDER = ["timestamp", "partition", "offset"]


def _clicks(spark: SparkSession, base_dir: str, field: str) -> DataFrame:
    """Distinct web clicks of known users with a text field of their JSON value."""
    clicks = read_topic(read_table(spark, base_dir, "topic_records"), "web-clicks").where(F.col("key").isNotNull())
    narrow = clicks.select("topic", *RECORD_ORDER, utf8_text("key").alias("key"), F.get_json_object(utf8_text("value"), f"$.{field}").alias(field))
    return distinct_records(narrow).drop("topic")


def lru_cache_hits(spark: SparkSession, base_dir: str, capacity: int = 5, fold_rows: int = FOLD_ROWS) -> DataFrame:
    """How often a least-recently-used cache of ``capacity`` items per user would have served the user's item uses."""
    uses = _clicks(spark, base_dir, "k").where(F.col("k").isNotNull())
    return timelines.cache_hits(uses, "key", "k", RECORD_ORDER, capacity, fold_rows)


def click_sessions(spark: SparkSession, base_dir: str, gap: str = "30 minutes", rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Visits of every user: clicks no more than ``gap`` apart, with length, clicks and first and last page."""
    clicks = _clicks(spark, base_dir, "page").withColumnRenamed("key", "user_key")
    at = F.struct(*RECORD_ORDER)
    return timelines.with_session_start(clicks, ["user_key"], "timestamp", RECORD_ORDER, gap, rows_per_range).groupBy("user_key", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("page").alias("pages"),
        F.min_by("page", at).alias("entry_page"),
        F.max_by("page", at).alias("exit_page"),
    )


def change_history(spark: SparkSession, base_dir: str, topic: str = "inventory-updates", rows_per_range: int = DEFAULT_ROWS_PER_RANGE, out_dir: str | None = None) -> DataFrame:
    """The values every key of a change log held and from when to when, written as a history table."""
    changes = read_topic(read_table(spark, base_dir, "topic_records"), topic).where(F.col("key").isNotNull())
    periods = timelines.validity_periods(changes.select("key", "value", *RECORD_ORDER), "key", "value", "timestamp", RECORD_ORDER[1:], rows_per_range)
    return materialize(periods, out_dir or job_dir(spark, "change_history"))


def request_traces(spark: SparkSession, base_dir: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Each request's way through the services, its duration and its first error, from the log entries that share its id."""
    entries = read_table(spark, base_dir, "app_logs").where(F.col("log_id") != "")
    return timelines.request_traces(entries, rows_per_range)


def payment_history_features(spark: SparkSession, base_dir: str, days: int = 7, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """For every payment what was known about its account just before it: earlier payments of the last ``days`` days.

    What happened within the window is the running total up to the payment less the total up to the window's
    start. Each payment therefore asks for totals at two times, and no window is ever gathered.
    """
    value, window = utf8_text("value"), days * 86_400_000_000
    text = lambda name: F.get_json_object(value, f"$.{name}")
    records = read_topic(read_table(spark, base_dir, "topic_records"), "payments").select(
        "topic", "partition", "offset", "key", F.unix_micros("timestamp").alias("at"),
        F.coalesce(text("amount_cents").try_cast("long"), F.lit(0)).alias("cents"),
        F.upper(F.regexp_replace(text("currency"), r"^\s+|\s+$", "")).alias("currency"),
        F.coalesce(text("status") == "declined", F.lit(False)).alias("was_declined"),
    )
    payments = materialize(distinct_records(records).drop("topic"), job_dir(spark, "payments"))
    keyed = payments.where(F.col("key").isNotNull())
    asked = keyed.withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1)))).withColumn("time", F.col("at") - F.when(F.col("sign") < 0, window).otherwise(0))
    is_payment = F.col("sign") > 0

    def within(groups: list[str], totals: dict) -> DataFrame:
        counted = {name: F.when(is_payment, total).otherwise(0) for name, total in totals.items()}
        sums = running_totals_before(asked, groups, "time", counted, rows_per_range)
        return sums.groupBy("partition", "offset").agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in totals])

    counts = within(["key"], {"earlier": F.lit(1), "declined": F.col("was_declined").cast("int")})
    amounts = within(["key", "currency"], {"earlier_cents": F.col("cents")})
    # Payments at one time do not precede each other, so the latest time before is sought among distinct times.
    times = running_max_before(keyed.select("key", "at").distinct(), ["key"], "at", "at", "last_at", rows_per_range)
    found = payments.join(counts, ["partition", "offset"], "left").join(amounts, ["partition", "offset"], "left").join(times, ["key", "at"], "left")
    since = F.when(F.col("earlier") > 0, F.col("at") - F.col("last_at"))
    return found.select("partition", "offset", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("earlier", "declined", "earlier_cents")], since.alias("since_last_us"))
