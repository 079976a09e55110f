"""Alerts on outgoing records that are not acknowledged in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.streaming.runner import run_available


def overdue(sends: DataFrame, receipts: DataFrame, limit: str = "30 seconds", lateness: str = "1 hour") -> DataFrame:
    """``record_id, topic, created_at, failures`` of every send without a success up to ``limit`` after it.

    Both inputs are streams. ``failures`` counts the distinct attempts that failed up to the
    limit. A row may arrive up to ``lateness`` behind the latest row of its stream, and a
    receipt's clock may run behind that of its record by as much; so an alert is final once
    both streams have passed the record by the limit and the lateness, and state older than
    that is given up. Copies of receipts and receipts of unknown records change nothing.
    """
    slack, within = F.expr(f"interval {lateness}"), F.expr(f"interval {limit}")
    sends = sends.select("record_id", "topic", "created_at").withWatermark("created_at", lateness)
    receipts = receipts.select(F.col("record_id").alias("receipt_of"), "attempt", "error", "acked_at").withWatermark("acked_at", lateness)
    answered = (
        (F.col("record_id") == F.col("receipt_of"))
        & (F.col("acked_at") <= F.col("created_at") + within)
        & (F.col("acked_at") >= F.col("created_at") - slack)
    )
    # Only one event time may enter the aggregation, so the receipt's time stays behind.
    outcomes = sends.join(receipts, answered, "left_outer").select(
        "record_id",
        "topic",
        "created_at",
        F.when(F.col("error").isNotNull(), F.col("attempt")).alias("failed_attempt"),
        (F.col("receipt_of").isNotNull() & F.col("error").isNull()).alias("succeeded"),
    )
    found = outcomes.groupBy("record_id", "topic", "created_at").agg(
        F.size(F.collect_set("failed_attempt")).cast("long").alias("failures"), F.max("succeeded").alias("in_time")
    )
    return found.where("not in_time").drop("in_time")


def raise_overdue(
    sends: DataFrame, receipts: DataFrame, group_dir: str, out_dir: str, limit: str = "30 seconds", lateness: str = "1 hour"
) -> DataFrame:
    """Append the alerts that have become final to ``out_dir`` and return all alerts so far.

    The file sink commits each batch together with the checkpoint in ``group_dir``, so a
    restart neither loses nor repeats an alert.
    """
    alerts = overdue(sends, receipts, limit, lateness)
    run_available(alerts, group_dir, sink_format="parquet", sink_path=out_dir)
    return sends.sparkSession.read.schema(alerts.schema).parquet(out_dir)
