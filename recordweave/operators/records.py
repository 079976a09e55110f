"""Per-record transforms: text/bytes conversion, value prefixing, transform chains,
row codecs, header flattening and text rendering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.functions.text import record_line, utf8_bytes, utf8_text

# Prefix an interceptor puts in front of every outgoing value.
DEFAULT_PREFIX = "prefix1-"


def decode_records(df: DataFrame, cols: Sequence[str] = ("key", "value")) -> DataFrame:
    """Binary key and value as UTF-8 text (invalid sequences as U+FFFD, null kept)."""
    for c in cols:
        df = df.withColumn(c, utf8_text(c))
    return df


def encode_records(df: DataFrame, cols: Sequence[str] = ("key", "value")) -> DataFrame:
    """Text key and value as UTF-8 bytes (null kept, "" as empty bytes)."""
    for c in cols:
        df = df.withColumn(c, utf8_bytes(c))
    return df


def prefix_values(df: DataFrame, prefix: str = DEFAULT_PREFIX, value: str = "value") -> DataFrame:
    """Value becomes ``prefix + value``; a null value becomes ``prefix + 'null'``."""
    return df.withColumn(value, F.concat(F.lit(prefix), F.coalesce(F.col(value), F.lit("null"))))


# A chain step maps the current value to (ok, new value); a failed step keeps its input.
Step = Callable[[Column], tuple[Column, Column]]


def apply_chain(df: DataFrame, steps: Sequence[Step], value: str = "value", failed: str = "failed_steps") -> DataFrame:
    """Apply ordered value transforms; a step whose ``ok`` is false leaves the value unchanged.

    Steps are column expressions, so a failure is a value (``ok`` false), never a
    task error. ``failed`` counts the failed steps of each row.
    """
    df = df.withColumn(failed, F.lit(0))
    for step in steps:
        # Each step reads the column of the one before; nested expressions would repeat all earlier steps.
        ok, new = step(F.col(value))
        df = df.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumns(
            {value: F.when(F.col("_ok"), new).otherwise(F.col(value)), failed: F.col(failed) + F.when(F.col("_ok"), 0).otherwise(1)}
        )
    return df.drop("_ok")


def explode_headers(df: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per header entry with its 0-based position; rows without headers give one null row."""
    return df.select(*keep, F.posexplode_outer("headers").alias("pos", "h")).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("h.key").alias("header_key"),
        utf8_text(F.col("h.value")).alias("header_value"),
    )


def format_records(df: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Records rendered as ``partition:<p>\\t key:<k>\\t offset<o>\\t value<v>`` lines."""
    return df.select(
        *keep,
        record_line("partition", utf8_text("key"), "offset", utf8_text("value")).alias("line"),
    )
