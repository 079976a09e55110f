"""Jobs reshaping the wide profile table and its cell writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators import cells as cellops
from recordweave.operators import regions as regionops
from recordweave.operators.merge import bucket_count
from recordweave.session import job_dir, materialize, read_table, table_bytes, table_name

FAMILIES = ["base_info", "extra_info"]


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows without exact copies (rows sharing a row key are copies)."""
    return read_table(spark, base_dir, "profile_rows").dropDuplicates(["row_key"])


def to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide profile rows reshaped into cells."""
    rows = _profiles(spark, base_dir)
    return cellops.to_cells(rows, cellops.family_fields(rows.schema, FAMILIES))


TO_CELLS_SQL = """
WITH p AS (SELECT DISTINCT ON (row_key) * FROM profile_rows),
c AS (
  SELECT row_key, 'base_info' AS family, 'name' AS qualifier, version, base_info.name AS value FROM p
  UNION ALL SELECT row_key, 'base_info', 'age', version, CAST(base_info.age AS VARCHAR) FROM p
  UNION ALL SELECT row_key, 'base_info', 'gender', version, base_info.gender FROM p
  UNION ALL SELECT row_key, 'base_info', 'city', version, base_info.city FROM p
  UNION ALL SELECT row_key, 'extra_info', 'job', version, extra_info.job FROM p
  UNION ALL SELECT row_key, 'extra_info', 'hobby', version, extra_info.hobby FROM p
  UNION ALL SELECT row_key, 'extra_info', 'email', version, extra_info.email FROM p
)
SELECT * FROM c WHERE value IS NOT NULL
"""


def from_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell writes gathered into one map per family of the newest value of each cell."""
    return cellops.from_cells(read_table(spark, base_dir, "cell_puts"), FAMILIES)


def merge_cells_into_profiles(
    spark: SparkSession,
    base_dir: str,
    table_dir: str | None = None,
    current_table: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Newer cell writes upserted into the profile table, giving the current profile per row key.

    Each field takes the newest write among the profile (at its row version) and
    the cells; the profile wins a tie, then the greatest cell value. Only the
    families and qualifiers of the profile schema are kept. The merged table is
    stored in buckets on row_key; with ``current_table`` (a version
    written by this job) the next merge reads it bucket by bucket and shuffles only
    the cell writes.
    """
    target = table_dir or job_dir(spark, "merge_cells_into_profiles")
    profiles = spark.table(current_table) if current_table else _profiles(spark, base_dir)
    fields = cellops.family_fields(profiles.schema, FAMILIES)
    writes = cellops.newest_field_writes(read_table(spark, base_dir, "cell_puts"), fields)
    merged = cellops.merge_cells(profiles, writes, fields, profiles.schema)
    name = table or table_name("profiles")
    buckets = bucket_count(spark, current_table, table_bytes(spark, base_dir, "profile_rows"))
    if not current_table:
        # Dealt out like the buckets, so each bucket is one sorted file; later versions are already read that way.
        merged = merged.repartition(buckets, "row_key")
    merged.write.bucketBy(buckets, "row_key").sortBy("row_key").option("path", target).mode("errorifexists").saveAsTable(name)
    return spark.table(name).select("row_key", *FAMILIES, "version")


def bulk_load_regions(spark: SparkSession, base_dir: str, r: int = 8, out_dir: str | None = None) -> DataFrame:
    """Cell writes cut into at most ``r`` regions of about equal load and written as sorted stores per region and family.

    Returns each region's key range, rows and cells per family, taken from the written stores.
    """
    target = out_dir or job_dir(spark, "bulk_load_regions")
    puts = read_table(spark, base_dir, "cell_puts").where(F.col("family").isin(FAMILIES) & F.col("value").isNotNull())
    cells = materialize(puts.select("row_key", "family", "qualifier", "version", "value").distinct(), f"{target}/cells")
    stores = regionops.write_stores(regionops.with_region(cells, r), f"{target}/stores")
    return regionops.region_report(stores, FAMILIES)


def profile_changes(
    spark: SparkSession, base_dir: str, since: str = "2026-09-23 00:00:00+00:00", until: str = "2026-09-30 00:00:00+00:00", out_dir: str | None = None
) -> DataFrame:
    """Cells of the wide table whose value at ``until`` is not the one they had at ``since``, written for a downstream copy.

    A cell's value is that of its newest write up to a time; of equally new ones a profile's wins, then the greatest text.
    """
    puts = read_table(spark, base_dir, "cell_puts").where(F.col("family").isin(FAMILIES) & F.col("value").isNotNull())
    writes = to_cells(spark, base_dir).withColumn("profile", F.lit(True)).unionByName(puts.withColumn("profile", F.lit(False)))

    def at(time: str) -> Column:
        known = F.col("version") <= F.unix_millis(F.lit(time).cast("timestamp"))
        return F.max(F.when(known, F.struct("version", "profile", "value")))["value"]

    values = writes.groupBy("row_key", "family", "qualifier").agg(at(since).alias("old_value"), at(until).alias("new_value"))
    return materialize(values.where(~F.col("old_value").eqNullSafe(F.col("new_value"))), out_dir or job_dir(spark, "profile_changes"))
