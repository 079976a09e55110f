"""Daily page traffic and distinct keys against plain-Python counts."""

import datetime
import os
import re

import pyarrow.parquet as pq
import pytest

from recordweave.plans import  topic_stats


@pytest.fixture(params=["sf0.01", "odd"])
def base(data_dir, request):
    return os.path.join(data_dir, request.param)


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def test_weekly_active_keys(spark, base):
    seen = {}
    for row in _rows(base, "topic_records"):
        if row["key"] is not None:
            seen.setdefault((row["topic"], row["timestamp"].date()), set()).add(row["key"])
    got = topic_stats.weekly_active_keys(spark, base).collect()
    assert {(r.topic, r.day) for r in got} == set(seen)
    for r in got:
        week = set().union(*(seen.get((r.topic, r.day - datetime.timedelta(days=i)), set()) for i in range(7)))
        assert r.keys_1d == len(seen[r.topic, r.day]) and r.keys_7d == len(week)


def test_days_can_be_added_one_by_one(spark, scratch):
    # Days of 60,000 keys, of which half return, so that the summaries have to estimate.
    days = [spark.range(i * 30_000, i * 30_000 + 60_000).selectExpr("'t' AS topic", "cast(cast(id AS string) AS binary) AS key", f"timestamp'2026-09-0{i + 1} 12:00:00' AS timestamp") for i in range(3)]
    for day in days:
        added = topic_stats.store_key_sketches(day, f"{scratch}/one-by-one")
    at_once = topic_stats.store_key_sketches(days[2].union(days[0]).union(days[1]).union(days[0]).repartition(7), f"{scratch}/at-once")
    found = topic_stats.weekly_reach(added).orderBy("day").collect()
    assert found == topic_stats.weekly_reach(at_once).orderBy("day").collect()
    for row, exact in zip(found, (60_000, 90_000, 120_000)):
        assert abs(row.keys_7d / exact - 1) < 0.05 and abs(row.keys_1d / 60_000 - 1) < 0.05
