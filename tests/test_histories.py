"""Jobs that follow keys through time, against plain-Python replays, also with keys spread over many ranges."""

import datetime
import itertools
import json
import os

import pyarrow.parquet as pq
import pytest

from recordweave.plans import histories
from tests.oracle import norm


@pytest.fixture(scope="module", params=[("sf0.01", None), ("odd", None), ("sf0.01", 40)], ids=str)
def case(data_dir, request):
    folder, rows_per_range = request.param
    return os.path.join(data_dir, folder), rows_per_range


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _records(base, topic):
    seen = {(r["partition"], r["offset"]): r for r in _rows(base, "topic_records") if r["topic"] == topic}
    return sorted((r for r in seen.values() if r["key"] is not None), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def _field(record, name):
    try:
        value = json.loads((record["value"] or b"").decode("utf-8", "replace"))[name]
    except (ValueError, KeyError, TypeError):
        return None
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _by_key(records):
    found = {}
    for record in records:
        found.setdefault(record["key"].decode("utf-8", "replace"), []).append(record)
    return found


def _same(got, expected):
    assert sorted(repr(norm(tuple(r))) for r in got) == sorted(repr(norm(r)) for r in expected)


def test_cache_hits_equal_a_replay(spark, case):
    base, ranges = case
    expected = []
    for key, records in _by_key(_records(base, "web-clicks")).items():
        cache, hits, evictions = [], 0, 0
        items = [item for item in (_field(r, "k") for r in records) if item is not None]
        for item in items:
            if item in cache:
                hits += 1
                cache.remove(item)
            elif len(cache) == 5:
                evictions += 1
                cache.pop(0)
            cache.append(item)
        if items:
            expected.append((key, len(items), hits, evictions, hits / len(items)))
    _same(histories.lru_cache_hits(spark, base, **({"fold_rows": ranges} if ranges else {})).collect(), expected)


def test_sessions_equal_a_replay(spark, case):
    base, ranges = case
    gap, expected = datetime.timedelta(minutes=30), []
    for key, records in _by_key(_records(base, "web-clicks")).items():
        sessions = []
        for record in records:
            if sessions and record["timestamp"] - sessions[-1][-1]["timestamp"] <= gap:
                sessions[-1].append(record)
            else:
                sessions.append([record])
        for s in sessions:
            pages = [_field(r, "page") for r in s]
            expected.append((key, s[0]["timestamp"], s[-1]["timestamp"], len(s), len(set(pages) - {None}), pages[0], pages[-1]))
    _same(histories.click_sessions(spark, base, **({"rows_per_range": ranges} if ranges else {})).collect(), expected)


def test_history_equals_a_replay(spark, case, scratch):
    base, ranges = case
    expected, held = [], {}
    records = _records(base, "inventory-updates")
    latest = {(r["key"], r["timestamp"]): r for r in records}
    for record in sorted(latest.values(), key=lambda r: r["timestamp"]):
        key, value, time = record["key"], record["value"], record["timestamp"]
        since, before = held.get(key, (None, None))
        if value != before:
            if before is not None:
                expected.append((key, before, since, time))
            held[key] = (time, value)
    expected += [(key, value, since, None) for key, (since, value) in held.items() if value is not None]
    got = histories.change_history(spark, base, out_dir=f"{scratch}/history", **({"rows_per_range": ranges} if ranges else {}))
    _same(got.collect(), expected)


def test_traces_equal_a_replay(spark, case):
    base, ranges = case
    requests = {}
    for row in sorted({r["entry_id"]: r for r in _rows(base, "app_logs")}.values(), key=lambda r: (r["logged_at"], r["entry_id"])):
        if row["log_id"]:
            requests.setdefault(row["log_id"], []).append(row)
    expected = []
    for log_id, rows in requests.items():
        errors = [r["message"] for r in rows if (r["level"] or "").lower() == "error"]
        path = [service for service, _ in itertools.groupby(r["service"] for r in rows)]
        expected.append((log_id, rows[0]["logged_at"], rows[-1]["logged_at"], len(rows), path, len(errors), errors[0] if errors else None))
    _same(histories.request_traces(spark, base, **({"rows_per_range": ranges} if ranges else {})).collect(), expected)


def test_a_gap_of_exactly_the_limit_does_not_split(spark):
    from recordweave.operators.timelines import with_session_start

    start = datetime.datetime(2026, 9, 1)
    times = [start + datetime.timedelta(seconds=s) for s in (0, 1800, 3600, 5401)]
    rows = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)] + [(None, start, 0)], "k string, t timestamp, n int")
    for size in (1, 2, 100):
        found = with_session_start(rows, ["k"], "t", ["t", "n"], "30 minutes", size).where("k is not null").orderBy("n").collect()
        assert [r.session_start for r in found] == [start, start, start, times[3]]
