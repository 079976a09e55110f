"""Writing and reading tables in file formats, including Hive row formats.

Avro, SequenceFile and RCFile tables go through the Hive SerDes, which need a
session built with ``enableHiveSupport()``; without one these functions raise
instead of silently writing another format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the folders of a partitioned write.

    Each folder then gets few, large files instead of one file per task. Adaptive
    execution still splits a folder that holds a large share of the rows across
    several tasks.
    """
    return df.hint("rebalance", *cols)


def require_hive(spark: SparkSession, what: str) -> None:
    """Raise a clear error unless the session has the Hive catalog."""
    impl = spark.conf.get("spark.sql.catalogImplementation", "in-memory")
    if impl != "hive":
        raise RuntimeError(
            f"{what} needs Hive table support: build the session with enableHiveSupport() "
            f"(spark.sql.catalogImplementation is {impl!r})"
        )


def write_hive_format(df: DataFrame, location: str, stored_as: str, name: str | None = None) -> str:
    """Store ``df`` as an external Hive table ``STORED AS <stored_as>`` at ``location``; returns the table name."""
    spark = df.sparkSession
    require_hive(spark, f"a {stored_as} table")
    table = name or f"rw_{stored_as.lower()}_{uuid.uuid4().hex[:10]}"
    view = f"{table}_input"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"CREATE TABLE {table} STORED AS {stored_as} LOCATION '{location}' AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return table


def write_json_gzip(df: DataFrame, path: str) -> None:
    """JSON lines, gzip-compressed, timestamps with microseconds and offset."""
    (
        df.write.mode("errorifexists")
        .option("compression", "gzip")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreNullFields", False)
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines read back with a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def with_micros(df: DataFrame, col: str) -> DataFrame:
    """Replace timestamp ``col`` by its microseconds since the epoch (for formats that keep only milliseconds)."""
    return df.withColumn(col, F.unix_micros(F.col(col)))


def from_micros(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, F.timestamp_micros(F.col(col)))


# Plain-text ledger formats: control-A with \N for null, a two-character separator,
# and quoted CSV with doubled quotes.
CONTROL_A = "\x01"
NULL_TOKEN = "\\N"


def write_delimited(df: DataFrame, path: str, sep: str = CONTROL_A, null_token: str = NULL_TOKEN) -> None:
    """Unquoted separated text, one line per row; null written as ``null_token``."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_multidelim(df: DataFrame, path: str, sep: str = "##") -> None:
    """Unquoted text with a multi-character separator; null written as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Quoted CSV with a header: quotes doubled, empty strings quoted, null as an empty field."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def verify_same_rows(written: DataFrame, expected: DataFrame, what: str) -> None:
    """Raise unless the number of rows and the sum of their hashes agree; neither side is shuffled."""
    def fingerprint(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*expected.columns).cast("decimal(38,0)"))).first()

    if fingerprint(written) != fingerprint(expected):
        raise RuntimeError(f"{what}: rows read back differ from the rows written")


def write_flagged(df: DataFrame, quarantined: Column, out_dir: str) -> DataFrame:
    """Write every row once, under ``out_dir/quarantined=false`` or ``out_dir/quarantined=true``.

    One pass over the input feeds both the kept rows and the quarantine table
    (the ``quarantined=true`` folder). Returns all rows read back with the flag.
    """
    flagged = df.withColumn("quarantined", F.coalesce(quarantined, F.lit(False)))
    clustered(flagged, "quarantined").write.mode("errorifexists").partitionBy("quarantined").parquet(out_dir)
    return df.sparkSession.read.schema(flagged.schema).parquet(out_dir)
