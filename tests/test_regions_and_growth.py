"""Bulk-load regions and growing topics against their rules in plain Python."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordweave.operators import regions
from recordweave.plans import cells, consumers
from tests import brute


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _check_regions(found, cell_rows, r):
    """Every cell lies in the region of its key, and no region is larger than allowed."""
    keys = sorted({key for key, _ in cell_rows}, key=str.encode)
    per_row = {key: 0 for key in keys}
    for key, _ in cell_rows:
        per_row[key] += 1
    assert [row.region for row in found] == list(range(1, len(found) + 1)) and len(found) <= r
    assert found[0].start_key == "" and found[-1].end_key is None
    for row, following in zip(found, [*found[1:], None]):
        assert following is None or row.end_key == following.start_key
        inside = [k for k in keys if k.encode() >= row.start_key.encode() and (row.end_key is None or k.encode() < row.end_key.encode())]
        assert row.rows == len(inside) > 0
        for family, count in (("base_info", row.base_info_cells), ("extra_info", row.extra_info_cells)):
            assert count == sum(1 for key, f in cell_rows if f == family and key in set(inside))
        assert row.base_info_cells + row.extra_info_cells <= 1.1 * len(cell_rows) / r + max(per_row[k] for k in inside)


@pytest.mark.parametrize("folder, r", [("sf0.01", 8), ("odd", 8), ("sf0.01", 3)])
def test_bulk_load_regions(spark, data_dir, scratch, folder, r):
    base = os.path.join(data_dir, folder)
    puts = {tuple(row.values()) for row in _rows(base, "cell_puts") if row["family"] in ("base_info", "extra_info") and row["value"] is not None}
    found = cells.bulk_load_regions(spark, base, r, out_dir=f"{scratch}/load").orderBy("region").collect()
    _check_regions(found, [(row[0], row[1]) for row in puts], r)
    store = spark.read.parquet(f"{scratch}/load/stores/region=1/family=base_info")
    assert len(store.inputFiles()) == 1
    stored = [row.row_key for row in store.collect()]
    assert stored == sorted(stored, key=str.encode)


def test_regions_of_skewed_keys(spark, scratch):
    # A third of the cells belongs to one row; the other keys crowd at one end.
    rows = [("m", "base_info", "q", i, "v") for i in range(1500)] + [(f"z{i * i:09d}", "extra_info", "q", 0, "v") for i in range(3000)]
    table = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string")
    stores = regions.write_stores(regions.with_region(table, 6, cells_per_file=100), f"{scratch}/stores")
    found = regions.region_report(stores, ["base_info", "extra_info"]).orderBy("region").collect()
    _check_regions(found, [(row[0], row[1]) for row in rows], 6)
    assert regions.region_report(regions.write_stores(regions.with_region(table.where("false"), 6), f"{scratch}/none"), ["base_info"]).count() == 0


@pytest.mark.parametrize("folder, topic, n", [("sf0.01", "web-clicks", 9), ("odd", "web-clicks", 9), ("sf0.01", "payments", 4), ("sf0.01", "svc-logs", 7)])
def test_grow_topic(spark, data_dir, scratch, folder, topic, n):
    base = os.path.join(data_dir, folder)
    records = {(r["offset"], r["partition"]): r["key"] for r in _rows(base, "topic_records") if r["topic"] == topic}
    moved, turn = [[] for _ in range(n)], 0
    for place, key in sorted(records.items()):
        if key is None:
            new, turn = turn % n, turn + 1
        else:
            new = brute.spread(key.decode("utf-8", "replace")) % n
        moved[new].append(place)
    latest = {}
    for c in _rows(base, "offset_commits"):
        if c["topic"] == topic:
            key = (c["group_id"], c["partition"])
            latest[key] = max(latest.get(key, (c["commit_ts"], -1)), (c["commit_ts"], c["committed_offset"]))
    expected = []
    for group in {g for g, _ in latest}:
        for new, places in enumerate(moved):
            unread = [i for i, (offset, old) in enumerate(places) if (group, old) not in latest or offset >= latest[group, old][1]]
            position = unread[0] if unread else len(places)
            expected.append((group, new, position, len(places), len(unread), len(places) - position - len(unread)))
    got = consumers.grow_topic(spark, base, topic, n, out_dir=f"{scratch}/grown").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    written = spark.read.parquet(f"{scratch}/grown/topic").select("partition", "offset", "old_offset", "old_partition").collect()
    assert {(r.partition, r.offset): (r.old_offset, r.old_partition) for r in written} == {(p, i): place for p, places in enumerate(moved) for i, place in enumerate(places)}
