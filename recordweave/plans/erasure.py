"""Erasing users from topics, outgoing records and receipts."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.text import utf8_text
from recordweave.session import job_dir, materialize, read_table


def _plain(text: Column) -> Column:
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def forget_users(spark: SparkSession, base_dir: str, users: Sequence[str] = ("user-00000042", "user-00001001"), out_dir: str | None = None) -> DataFrame:
    """Write topics, outgoing records and receipts without the rows of ``users`` and count both parts per table and topic.

    A record belongs to the user that its key names, whatever the case of its ASCII letters and the spaces around it; a receipt
    belongs to the user of its outgoing record. Values are not searched. All other rows are written unchanged,
    also those without a key.
    """
    target = out_dir or job_dir(spark, "forget_users")
    names = F.array(*[_plain(F.lit(user)) for user in users])
    theirs = lambda text: F.coalesce(F.array_contains(names, _plain(text)), F.lit(False))
    outbox, receipts = read_table(spark, base_dir, "outbox_records"), read_table(spark, base_dir, "send_receipts")
    gone = materialize(outbox.where(theirs(F.col("key"))).select("record_id").distinct(), f"{target}/erased_ids")

    counts = []
    for source, rows, kept in (
        ("topic_records", (landed := read_table(spark, base_dir, "topic_records")), landed.where(~theirs(utf8_text("key")))),
        ("outbox_records", outbox, outbox.where(~theirs(F.col("key")))),
        ("send_receipts", receipts, receipts.join(gone, "record_id", "left_anti").select(*receipts.columns)),
    ):
        stored = materialize(kept, f"{target}/{source}.parquet")
        number = F.count(F.lit(1))
        before, after = rows.groupBy("topic").agg(number.alias("all")), stored.groupBy("topic").agg(number.alias("left"))
        left = F.coalesce("left", F.lit(0))
        counts.append(before.join(after, "topic", "left").select(F.lit(source).alias("source"), "topic", (F.col("all") - left).alias("erased"), left.alias("kept")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
