"""Jobs without a SQL statement, checked against plain-Python versions over the sf0.01 tables."""

import csv
import io
import json
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from recordweave.plans import  records, sequences
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_dir, request):
    return os.path.join(data_dir, request.param)


def _k(v):
    return None if isinstance(v, float) and v != v else v


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _payments(sf):
    df = pd.read_parquet(os.path.join(sf, "topic_records.parquet"))
    df = df[df.topic == "payments"].drop_duplicates(["topic", "partition", "offset"])

    def amount(v):
        try:
            a = json.loads(bytes(v).decode("utf-8", "replace")).get("amount_cents")
            return int(a) if isinstance(a, int) and not isinstance(a, bool) else 0
        except Exception:
            return 0

    df = df.assign(account=df.key.map(_text), x=df.value.map(amount))
    return df.sort_values(["timestamp", "partition", "offset"])


def test_max_nonadjacent_sum_brute(spark, sf):
    df = _payments(sf)
    expected = {}
    for acct, g in df.groupby("account", dropna=False):
        xs = list(g.x)
        expected[_k(acct)] = None if min(xs) < 0 else brute.nonadjacent(xs)
    got = {r.account: r.best for r in sequences.max_nonadjacent_sum(spark, sf).collect()}
    assert got == expected


def test_max_nonadjacent_sum_circular_brute(spark, sf):
    df = _payments(sf)
    df = df.assign(hour=pd.to_datetime(df.timestamp, utc=True).dt.hour)
    expected = {}
    for acct, g in df.groupby("account", dropna=False):
        hours = g.groupby("hour").x.sum().to_dict()
        expected[_k(acct)] = brute.nonadjacent_circular([int(hours.get(h, 0)) for h in range(24)])
    got = {r.account: r.best for r in sequences.max_nonadjacent_sum_circular(spark, sf).collect()}
    assert got == expected


def test_recent_distinct_items_brute(spark, sf):
    df = pd.read_parquet(os.path.join(sf, "topic_records.parquet"))
    df = df[df.topic == "web-clicks"].drop_duplicates(["topic", "partition", "offset"]).sort_values(["timestamp", "partition", "offset"])
    expected = {}
    for k, g in df.groupby(df.key.map(_text), dropna=False):
        items = []
        for v in g.value:
            try:
                item = json.loads(_text(v)).get("k") if v is not None else None
            except Exception:
                item = None
            items.append(item if item is None or isinstance(item, str) else json.dumps(item))
        if any(i is not None for i in items):
            expected[_k(k)] = brute.lru([i for i in items if i is not None], 5)
    got = {}
    for r in sequences.recent_distinct_items(spark, sf).orderBy("key", "rank").collect():
        got.setdefault(r.key, []).append(r.item)
    assert got == expected


def _py_decode(v):
    if v is None:
        return (None, None, "null_value")
    b = bytes(v)
    if len(b) < 8:
        return (None, None, "too_short")
    n1 = int.from_bytes(b[:4], "big", signed=True)
    if n1 < 0 or 8 + n1 > len(b):
        return (None, None, "bad_length")
    n2 = int.from_bytes(b[4 + n1 : 8 + n1], "big", signed=True)
    if n2 < 0 or 8 + n1 + n2 > len(b):
        return (None, None, "bad_length")
    if 8 + n1 + n2 < len(b):
        return (None, None, "trailing_bytes")
    try:
        return (b[4 : 4 + n1].decode("utf-8"), b[8 + n1 : 8 + n1 + n2].decode("utf-8"), None)
    except UnicodeDecodeError:
        return (None, None, "invalid_utf8")


def test_hash_and_suffix_routing_brute(spark, sf):
    outbox = pd.read_parquet(os.path.join(sf, "outbox_records.parquet"))
    keys = dict(zip(outbox.record_id, outbox.key))
    for r in records.hash_keys(spark, sf).collect():
        assert r.key_hash == brute.spread(keys[r.record_id])
    for r in records.route_by_suffix(spark, sf).collect():
        assert r.partition == brute.suffix_partition(keys[r.record_id], 3)
    for r in records.route_by_key(spark, sf).collect():
        k = keys[r.record_id]
        assert r.partition == (None if k is None else brute.spread(k) % 3)


def _py_lines(body):
    pieces = body.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def _py_active(s):
    return None if s is None else {"true": True, "false": False}.get(s.lower())


def _py_amount(s):
    return float(s) if s is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def _py_ledger(fields):
    if len(fields) != 5 or fields[0] is None or not re.fullmatch(r"[0-9]+", fields[0]) or int(fields[0]) >= 2**63:
        return None
    return (int(fields[0]), fields[1], _py_amount(fields[2]), _py_active(fields[3]), fields[4])


def _drops(sf, prefix):
    df = pd.read_parquet(os.path.join(sf, "text_drops.parquet"))
    return df[df.path.str.startswith(prefix)]
