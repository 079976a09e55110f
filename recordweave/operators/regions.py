"""Cutting a wide table into regions of equal load for a bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordweave.operators.sequencing import range_buckets

# Ranges counted per region; regions are put together from whole ranges, so their sizes differ by few of these.
RANGES_PER_REGION = 40
CELLS_PER_FILE = 5_000_000

STORE_SCHEMA = "row_key string, qualifier string, version long, value string, region int, family string"


def with_region(cells: DataFrame, regions: int, cells_per_file: int = CELLS_PER_FILE) -> DataFrame:
    """Add ``region``, numbered from 1 in row-key order, and ``file``, a part of the region's keys.

    Each of at most ``regions`` regions gets about the same number of cells. A row is never divided, so
    only a row with more cells than a region's share makes a larger one. ``cells`` is read
    three times and should be a stored table.
    """
    total, most = cells.count(), regions * RANGES_PER_REGION
    tagged = range_buckets(cells.withColumn("_all", F.lit(0)), ["_all"], "row_key", max(1, total // most), small_groups=True, most_ranges=2 * most)
    before = Window.partitionBy("_all").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = tagged.groupBy("_all", "_bucket").agg(F.count(F.lit(1)).alias("_cells"))
    ranges = ranges.withColumn("_start", F.coalesce(F.sum("_cells").over(before), F.lit(0)))
    ranges = ranges.withColumn("_share", F.floor(F.col("_start") * regions / max(1, total)))
    numbered = ranges.select(
        "_bucket",
        F.dense_rank().over(Window.partitionBy("_all").orderBy("_share")).alias("region"),
        F.floor(F.col("_start") / cells_per_file).alias("file"),
    )
    # At most twice as many rows as ranges were asked for.
    return tagged.join(F.broadcast(numbered), "_bucket").drop("_all", "_bucket")


def write_stores(cells: DataFrame, path: str) -> DataFrame:
    """Write each region and family of :func:`with_region` as a folder of files in row-key order, sorted inside."""
    dealt = cells.repartition("region", "family", "file")
    ordered = dealt.sortWithinPartitions("region", "family", "row_key", "qualifier", F.desc("version"), "value")
    ordered.drop("file").write.mode("errorifexists").partitionBy("region", "family").parquet(path)
    return cells.sparkSession.read.schema(STORE_SCHEMA).parquet(path)


def region_report(stores: DataFrame, families: list[str]) -> DataFrame:
    """Key range, rows and cells per family of every stored region; the outer ends are open."""
    counts = [F.count_if(F.col("family") == family).alias(f"{family}_cells") for family in families]
    found = stores.groupBy("region").agg(F.min("row_key").alias("first_key"), F.count_distinct("row_key").alias("rows"), *counts)
    # One row per region.
    following = F.lead("first_key").over(Window.orderBy("region"))
    start = F.when(F.col("region") == 1, F.lit("")).otherwise(F.col("first_key"))
    return found.select("region", start.alias("start_key"), following.alias("end_key"), "rows", *[f"{family}_cells" for family in families])
