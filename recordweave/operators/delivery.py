"""Send attempts and their acknowledgements: ratios, outcomes and what must be sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to the hour in UTC, whatever the session time zone."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def ack_counts(receipts: DataFrame, *group: Column | str) -> DataFrame:
    """Successes (null error), failures and the success ratio in 0..1 per group."""
    s = F.count_if(F.col("error").isNull())
    f = F.count_if(F.col("error").isNotNull())
    return receipts.groupBy(*group).agg(
        s.alias("successes"),
        f.alias("failures"),
        F.try_divide(s.cast("double"), (s + f).cast("double")).alias("success_ratio"),
    )


def receipt_summary(receipts: DataFrame) -> DataFrame:
    """Per record_id: distinct attempts, whether any attempt succeeded, the first success and the last error."""
    ok = F.col("error").isNull()
    return receipts.groupBy("record_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max("attempt").alias("max_attempt"),
        F.count_if(ok).alias("successes"),
        F.min_by(F.struct("partition", "offset"), F.when(ok, F.col("attempt"))).alias("first_ok"),
        F.max_by("error", "attempt").alias("last_error"),
    )


def final_outcome(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each outgoing record's state after retries: acked, failed or pending."""
    summary = receipt_summary(receipts)
    joined = outbox.select("record_id", "topic").join(summary, on="record_id", how="left")
    status = (
        F.when(F.col("successes") > 0, F.lit("acked"))
        .when(F.col("attempts").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "record_id",
        "topic",
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        status.alias("status"),
        F.when(F.col("successes") > 0, F.col("first_ok.partition")).alias("partition"),
        F.when(F.col("successes") > 0, F.col("first_ok.offset")).alias("offset"),
        F.when(status == "failed", F.col("last_error")).alias("last_error"),
    )


def resend_queue(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Records with no receipt or only failed ones, with the next attempt number and the last error."""
    summary = receipt_summary(receipts)
    joined = outbox.select("record_id", "topic").join(summary, on="record_id", how="left")
    return joined.where(F.coalesce(F.col("successes"), F.lit(0)) == 0).select(
        "record_id",
        "topic",
        (F.coalesce(F.col("max_attempt"), F.lit(0)) + 1).cast("int").alias("next_attempt"),
        "last_error",
    )
