"""Blanks in text files, strict ids, tables created twice, sorted buckets and unnamed positions."""

import os
import re

import pytest
from pyspark.sql import functions as F

from recordweave.functions.text import parse_id
from recordweave.operators.consumers import read_from_positions
from recordweave.plans import tables
from recordweave.sources import formats


def test_blanks_around_names_are_written(spark, scratch):
    rows = spark.createDataFrame([("1", " lead trail "), ("2", "x")], "id string, name string")
    formats.write_delimited(rows, f"{scratch}/a")
    formats.write_multidelim(rows, f"{scratch}/b")
    formats.write_csv(rows, f"{scratch}/c")
    for folder in "abc":
        assert any(" lead trail " in row.value for row in spark.read.text(f"{scratch}/{folder}").collect())


def test_an_id_with_a_carriage_return_is_bad(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("x",)], "id string")
    assert [row.id for row in rows.select(parse_id("id").alias("id")).collect()] == [12, None, None, None]


def test_each_bucket_is_one_sorted_file(spark, scratch):
    rows = spark.range(1000).withColumn("record_id", F.col("id") * 7 % 1000).repartition(6)
    table = tables.save_bucketed(rows, tables._table_name("sorted"), 4, "record_id", f"{scratch}/buckets")
    files = table.select("record_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).collect()
    assert len({row.file for row in files}) == 4
    for name in {row.file for row in files}:
        ids = [row.record_id for row in sorted((row for row in files if row.file == name), key=lambda row: row.at)]
        assert ids == sorted(ids)


def test_every_partition_without_a_position_is_named(spark):
    records = spark.range(60).select(F.lit("t").alias("topic"), F.col("id").cast("int").alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"))
    commits = spark.sql("SELECT 'g' AS group_id, 't' AS topic, 99 AS partition, 1L AS committed_offset, current_timestamp() AS commit_ts, '' AS metadata")
    with pytest.raises(RuntimeError) as error:
        read_from_positions(records, commits, "g", reset="none")
    assert len(re.findall(r"\bt-\d+", str(error.value))) == 60
