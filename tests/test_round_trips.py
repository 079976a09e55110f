"""Writers read back what they wrote; layouts and merges keep their laws."""

import glob
import datetime
import os

import pytest
from pyspark.sql import functions as F

from recordweave.plans import consumers, records, tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _table(spark, sf, name):
    return spark.read.parquet(os.path.join(sf, f"{name}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orc_round_trip(spark, sf, scratch):
    out = f"{scratch}/orc"
    assert _same(tables.orc_round_trip(spark, sf, out_dir=out), _table(spark, sf, "outbox_records"))
    assert glob.glob(f"{out}/*.zlib.orc")


def test_parquet_topic_layout(spark, sf, scratch):
    out = f"{scratch}/layout"
    got = tables.parquet_topic_layout(spark, sf, out_dir=out)
    assert _same(got, _table(spark, sf, "topic_records"))
    assert os.path.isdir(f"{out}/topic=payments/partition=0")


def test_write_bucketed_and_bucketed_join_plan(spark, sf, scratch):
    got = tables.write_bucketed(spark, sf, out_dir=f"{scratch}/b4")
    assert _same(got, _table(spark, sf, "outbox_records"))
    joined = tables.bucketed_join(spark, sf, out_dir=f"{scratch}/b8")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_compact_files_keeps_rows_and_bounds_files(spark, sf, scratch):
    out = f"{scratch}/compact"
    got = tables.compact_files(spark, sf, target_bytes=64 * 1024, out_dir=out)
    cols = ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert _same(got, _table(spark, sf, "topic_records").select(*cols))
    small = sum(os.path.getsize(p) for p in glob.glob(f"{out}/small/*.parquet"))
    files = glob.glob(f"{out}/compacted/*.parquet")
    assert 0 < len(files) <= -(-small // (64 * 1024)) + 1
    assert all(os.path.getsize(p) > 0 for p in files)


def test_dedupe_is_idempotent(spark, sf, scratch):
    once = records.dedupe_landed_records(spark, sf, out_dir=f"{scratch}/d1")
    once.write.parquet(f"{scratch}/base/topic_records.parquet")
    twice = records.dedupe_landed_records(spark, f"{scratch}/base", out_dir=f"{scratch}/d2")
    assert _same(once, twice)
    assert once.count() == once.select("topic", "partition", "offset").distinct().count()


def test_compacted_view_drops_tombstones(spark, sf, scratch):
    got = consumers.compacted_topic_view(spark, sf, table_dir=f"{scratch}/c")
    latest = {}
    for r in _table(spark, sf, "topic_records").where(F.col("key").isNotNull()).collect():
        order = (r.timestamp is not None, r.timestamp, r.partition, r.offset)
        if (r.topic, bytes(r.key)) not in latest or order > latest[r.topic, bytes(r.key)][0]:
            latest[r.topic, bytes(r.key)] = order, r.value
    expected = {(*k, bytes(v).decode("utf-8", "replace"), *o[2:]) for k, (o, v) in latest.items() if v is not None}
    rows = got.collect()
    assert {(r.topic, bytes(r.key), r.value, r.partition, r.offset) for r in rows} == expected and len(rows) == len(expected)


def test_an_older_record_does_not_restore_a_deleted_key(spark, scratch):
    kinds = "topic string, key binary, value binary, partition int, offset long, timestamp timestamp_ltz"
    at = lambda minute: datetime.datetime(2026, 9, 1, 12, minute)
    batches = {
        "first": [("t", b"a", b"1", 0, 1, at(1)), ("t", b"b", b"1", 0, 2, at(1))],
        "deletion": [("t", b"a", None, 0, 3, at(10))],
        "late": [("t", b"a", b"old", 0, 4, at(5)), ("t", b"b", b"2", 0, 5, at(11))],
    }
    current = None
    for name, rows in batches.items():
        spark.createDataFrame(rows, kinds).write.parquet(f"{scratch}/{name}/topic_records.parquet")
        view = consumers.compacted_topic_view(
            spark, f"{scratch}/{name}", table_dir=f"{scratch}/{name}/table", table=f"restore_{name}", current_table=current
        )
        current = f"restore_{name}"
    assert [(bytes(r.key), r.value) for r in view.collect()] == [(b"b", "2")]


def test_bucketed_merge_shuffles_only_the_batch(spark, scratch):
    from recordweave.operators.merge import merge_into_bucketed, merged_rows

    first = spark.createDataFrame([(i, f"v{i}", i) for i in range(500)], "id long, v string, ts long")
    merge_into_bucketed(None, first, ["id"], ["ts"], "merge_plan_v1", f"{scratch}/v1", 8)
    batch = spark.createDataFrame([(i % 300, f"w{i}", 1000 + i) for i in range(250, 900)] + [(7, None, 5000)], "id long, v string, ts long")
    rows = merged_rows(spark.table("merge_plan_v1"), batch, ["id"], ["ts"], 8)
    got = {r.id: r.v for r in rows.collect()}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 2
    assert got[7] is None and got[10] == "w610" and got[400] == "v400" and got[299] == "w899" and len(got) == 500


def test_cell_merges_track_field_versions(spark, scratch):
    from recordweave.operators import cells as cellops

    # Made-up profile and cell writes: the second batch updates a field last written at version 5
    # with version 7, although another field already moved the row to version 9.
    profiles = spark.createDataFrame(
        [("r1", ("Ann", 30), 5)], "row_key string, base_info struct<name:string, age:int>, version long"
    )
    fields = {"base_info": ["name", "age"]}
    first = spark.createDataFrame([("r1", "base_info", "age", 9, "31")], "row_key string, family string, qualifier string, version long, value string")
    v1 = cellops.merge_cells(profiles, cellops.newest_field_writes(first, fields), fields, profiles.schema)
    v1.write.bucketBy(4, "row_key").sortBy("row_key").option("path", f"{scratch}/p1").saveAsTable("cells_merge_v1")
    stored = spark.table("cells_merge_v1")
    second = spark.createDataFrame(
        [("r1", "base_info", "name", 7, "Anna"), ("r1", "base_info", "age", 8, "99"), ("r2", "base_info", "name", 1, "Bo")],
        "row_key string, family string, qualifier string, version long, value string",
    )
    v2 = {r.row_key: r for r in cellops.merge_cells(stored, cellops.newest_field_writes(second, fields), fields, stored.schema).collect()}
    assert tuple(v2["r1"].base_info) == ("Anna", 31) and v2["r1"].version == 9
    assert tuple(v2["r2"].base_info) == ("Bo", None) and v2["r2"].version == 1
    again = {r.row_key: r for r in cellops.merge_cells(stored, cellops.newest_field_writes(first, fields), fields, stored.schema).collect()}
    assert tuple(again["r1"].base_info) == ("Ann", 31)
