"""Trimming, erasing, auditing, changes and payment features against plain-Python versions."""

import collections
import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

from recordweave.plans import cells, consumers, erasure, histories
from tests.oracle import norm


@pytest.fixture(params=["sf0.01", "odd"])
def base(data_dir, request):
    return os.path.join(data_dir, request.param)


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _same(got, expected):
    assert sorted(repr(norm(tuple(r))) for r in got) == sorted(repr(norm(r)) for r in expected)


@pytest.mark.parametrize("rows_per_range", [2_000_000, 25])
def test_payment_history_features(spark, base, rows_per_range):
    week = datetime.timedelta(days=7)
    records = {(r["partition"], r["offset"]): r for r in _rows(base, "topic_records") if r["topic"] == "payments"}
    accounts = collections.defaultdict(list)
    for place, r in records.items():
        try:
            value = json.loads((r["value"] or b"").decode("utf-8", "replace"))
        except ValueError:
            value = {}
        currency = value.get("currency")
        fields = (value.get("amount_cents") or 0, currency and currency.strip().upper(), value.get("status"))
        accounts[r["key"]].append((r["timestamp"], place, fields))
    expected = []
    for key, payments in accounts.items():
        for time, place, (_, currency, _) in payments:
            earlier = [p for p in payments if key is not None and p[0] < time and time - p[0] <= week]
            since = (time - max(p[0] for p in earlier)) // datetime.timedelta(microseconds=1) if earlier else None
            cents = sum(p[2][0] for p in earlier if p[2][1] == currency)
            expected.append((*place, len(earlier), sum(p[2][2] == "declined" for p in earlier), cents, since))
    _same(histories.payment_history_features(spark, base, rows_per_range=rows_per_range).collect(), expected)


@pytest.mark.parametrize("rows_per_range", [2_000_000, 25])
def test_trim_topics(spark, base, scratch, rows_per_range):
    partitions = collections.defaultdict(dict)
    for r in _rows(base, "topic_records"):
        partitions[r["topic"], r["partition"]][r["offset"]] = (r["timestamp"], len(r["key"] or b"") + len(r["value"] or b""))
    oldest = max(t for records in partitions.values() for t, _ in records.values()) - datetime.timedelta(days=7)
    positions = {}
    for c in sorted(_rows(base, "offset_commits"), key=lambda c: (c["commit_ts"], c["committed_offset"])):
        positions[c["group_id"], c["topic"], c["partition"]] = c["committed_offset"]
    expected = []
    for place, records in partitions.items():
        left, removed = sorted(records), []
        while left and (records[left[0]][0] < oldest or sum(records[o][1] for o in left) > 20_000):
            removed.append(left.pop(0))
        losing = sorted(g for (g, *at), position in positions.items() if tuple(at) == place and removed and position <= removed[-1])
        start = left[0] if left else max(records) + 1
        expected.append((*place, start, len(left), len(removed), sum(records[o][1] for o in removed), losing))
    _same(consumers.trim_topics(spark, base, out_dir=f"{scratch}/topics", rows_per_range=rows_per_range).collect(), expected)
    assert spark.read.parquet(f"{scratch}/topics").count() == sum(row[3] for row in expected)


def test_forget_users(spark, base, scratch):
    names = {"user-00000042", "user-00001001"}
    theirs = lambda text: text is not None and "".join(c.lower() if c.isascii() else c for c in text.strip(" ")) in names
    outbox = _rows(base, "outbox_records")
    gone = {r["record_id"] for r in outbox if theirs(r["key"])}
    flagged = [("topic_records", r["topic"], r["key"] is not None and theirs(r["key"].decode("utf-8", "replace"))) for r in _rows(base, "topic_records")]
    flagged += [("outbox_records", r["topic"], theirs(r["key"])) for r in outbox]
    flagged += [("send_receipts", r["topic"], r["record_id"] in gone) for r in _rows(base, "send_receipts")]
    counts = collections.Counter(flagged)
    expected = [(source, topic, counts[source, topic, True], counts[source, topic, False]) for source, topic in {row[:2] for row in flagged}]
    got = erasure.forget_users(spark, base, out_dir=f"{scratch}/kept").collect()
    _same(got, expected)
    assert sum(row.erased for row in got) > 0
    kept = spark.read.parquet(f"{scratch}/kept/send_receipts.parquet").collect()
    _same(kept, [tuple(r.values()) for r in _rows(base, "send_receipts") if r["record_id"] not in gone])
    assert sum(row.erased for row in erasure.forget_users(spark, f"{scratch}/kept", out_dir=f"{scratch}/again").collect()) == 0


def test_profile_changes(spark, base):
    writes = [((r["row_key"], r["family"], r["qualifier"]), (r["version"], False, r["value"])) for r in _rows(base, "cell_puts") if r["family"] in cells.FAMILIES and r["value"] is not None]
    for row in _rows(base, "profile_rows"):
        for family in cells.FAMILIES:
            for qualifier, value in (row[family] or {}).items():
                if value is not None:
                    writes.append(((row["row_key"], family, qualifier), (row["version"], True, str(value))))

    def state(day):
        limit, newest = datetime.datetime(2026, 9, day, tzinfo=datetime.timezone.utc).timestamp() * 1000, {}
        for cell, write in writes:
            if write[0] <= limit:
                newest[cell] = max(newest.get(cell, write), write)
        return {cell: write[2] for cell, write in newest.items()}

    old, new = state(23), state(30)
    _same(cells.profile_changes(spark, base).collect(), [(*cell, old.get(cell), value) for cell, value in new.items() if old.get(cell) != value])
