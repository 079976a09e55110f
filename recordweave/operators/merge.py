"""Upserts for tables stored as plain files: the newest row per key wins.

Without a transactional table format a merge writes the next version of the
table. Versions are stored bucketed on the merge key, so the next merge reads
the present version bucket by bucket and shuffles only the batch. Rows that mark
a deletion are stored like others and hidden by the reader: without them, an
older record that arrives late would bring a deleted key back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BYTES = 1 << 30


def bucket_count(spark: SparkSession, current_table: str | None, first_batch_bytes: int) -> int:
    """Buckets of the next version: as many as the present one has, or one per GiB of the first batch and 8 at least."""
    if current_table:
        about = spark.sql(f"DESCRIBE EXTENDED {current_table}")
        return int(about.where("col_name = 'Num Buckets'").first()["data_type"])
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(8, math.ceil(first_batch_bytes / BUCKET_BYTES)))


def latest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key of a batch (map-side combined, so hot keys are cheap)."""
    others = [c for c in batch.columns if c not in keys]
    winner = F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order]))
    return batch.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*").select(*batch.columns)


def merged_rows(
    current: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    buckets: int,
) -> DataFrame:
    """The rows of the next version: ``current`` merged with the latest batch row per key (see :func:`merge_into_bucketed`)."""
    keys = list(keys)
    if any(c in keys for c in order):
        raise ValueError("order columns must not be merge keys")
    cols = batch.columns
    latest = latest_per_key(batch, keys, order)
    if current is None:
        # Hash-partitioned like the buckets, so each task writes a single bucket file.
        merged = latest.repartition(buckets, *keys)
    else:
        others = [c for c in cols if c not in keys]
        stored = current.select(*cols, F.lit(True).alias("_in_current"))
        incoming = latest.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in others], F.lit(True).alias("_in_batch"))
        joined = stored.join(incoming, on=keys, how="full_outer")
        stored_order = F.struct(*[F.col(c) for c in order])
        incoming_order = F.struct(*[F.col(f"_b_{c}") for c in order])
        take_batch = F.col("_in_batch").isNotNull() & (
            F.col("_in_current").isNull() | (incoming_order >= stored_order)
        )
        merged = joined.select(
            *keys, *[F.when(take_batch, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in others]
        ).select(*cols)
    return merged


def merge_into_bucketed(
    current: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    table: str,
    path: str,
    buckets: int,
) -> DataFrame:
    """Merge a batch into a table stored in ``buckets`` buckets on ``keys`` and store the next version.

    The batch is first reduced to its latest row per key. With a present version
    (``current``, a table bucketed the same way) the two meet in a full outer join
    on the keys that reads the present version bucket by bucket: only the batch is
    shuffled. The batch row wins when its ``order`` is at least the stored one.
    The next version is saved as catalog table ``table`` at ``path``, bucketed and sorted on the keys.
    """
    merged = merged_rows(current, batch, keys, order, buckets)
    merged.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).mode("errorifexists").saveAsTable(table)
    return merged.sparkSession.table(table)
