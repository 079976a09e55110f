"""Jobs checked against pandas versions over the sf0.01 and odd tables."""

import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordweave.plans import cells, records, topic_stats
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_dir, request):
    return os.path.join(data_dir, request.param)


def _pd(sf, name):
    return pd.read_parquet(os.path.join(sf, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _bag(rows):
    return Counter(repr(tuple(_none(x) for x in r)) for r in rows)


def test_sample_bucket(spark, sf):
    ob = _pd(sf, "outbox_records")
    expected = [(r, _none(k)) for r, k in zip(ob.record_id, ob.key) if brute.spread(_none(k)) % 4 == 0]
    assert _bag(records.sample_bucket(spark, sf).collect()) == _bag(expected)


def test_sample_rows_is_a_repeatable_sub_multiset(spark, sf):
    a = records.sample_rows(spark, sf, fraction=0.05, seed=3)
    b = records.sample_rows(spark, sf, fraction=0.05, seed=3)
    full = spark.read.parquet(os.path.join(sf, "topic_records.parquet")).select("topic", "partition", "offset", "key", "value")
    n, f = full.count(), 0.05
    got = a.count()
    assert abs(got - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.exceptAll(full).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_select_where(spark, sf):
    tr = _pd(sf, "topic_records")
    pay = tr[tr.topic == "payments"]
    expected = [
        (p, o, brute.text(v)) for p, o, v in zip(pay.partition, pay.offset, pay.value)
        if v is not None and '"status":"declined"' in brute.text(v)
    ]
    got = records.select_where(spark, sf)
    assert got.where(F.col("source_file").isNull()).count() == 0
    assert _bag(got.select("partition", "offset", "value").collect()) == _bag(expected)


def test_explode_headers(spark, sf):
    tr = _pd(sf, "topic_records")
    expected = []
    for t, p, o, hs in zip(tr.topic, tr.partition, tr.offset, tr.headers):
        if hs is None or len(hs) == 0:
            expected.append((t, p, o, None, None, None))
        else:
            for i, h in enumerate(hs):
                expected.append((t, p, o, i, h["key"], brute.text(h["value"])))
    assert _bag(records.explode_headers(spark, sf).collect()) == _bag(expected)


def test_format_records_and_decode(spark, sf, scratch):
    tr = _pd(sf, "topic_records")
    expected = [
        (t, p, o, brute.record_line(p, brute.text(k), o, brute.text(v)))
        for t, p, o, k, v in zip(tr.topic, tr.partition, tr.offset, tr.key, tr.value)
    ]
    assert _bag(records.format_records(spark, sf, out_dir=f"{scratch}/lines").collect()) == _bag(expected)
    decoded = [(t, p, o, brute.text(k), brute.text(v)) for t, p, o, k, v in zip(tr.topic, tr.partition, tr.offset, tr.key, tr.value)]
    got = records.decode_records(spark, sf).select("topic", "partition", "offset", "key", "value").collect()
    assert _bag(got) == _bag(decoded)


def test_union_outgoing_landed(spark, sf):
    tr, ob = _pd(sf, "topic_records"), _pd(sf, "outbox_records")
    landed = tr[tr.topic == "web-clicks"]
    out = ob[ob.topic == "web-clicks"]
    expected = [("landed", t, p, o, brute.text(k), brute.text(v)) for t, p, o, k, v in zip(landed.topic, landed.partition, landed.offset, landed.key, landed.value)]
    expected += [("outbox", t, _none(p), None, _none(k), _none(v)) for t, p, k, v in zip(out.topic, out.partition, out.key, out.value)]
    got = records.union_outgoing_landed(spark, sf).collect()
    assert _bag((r.source, r.topic, r.partition, r.offset, r.key, r.value) for r in got) == _bag(
        (s, t, None if p is None else int(p), o, k, v) for s, t, p, o, k, v in expected
    )


def test_hot_keys_per_partition(spark, sf):
    tr = _pd(sf, "topic_records").drop_duplicates(["topic", "partition", "offset"])
    tr = tr[tr.key.notna()]
    expected = []
    for (t, p), g in tr.groupby(["topic", "partition"]):
        counts = Counter(bytes(k) for k in g.key)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected += [(t, p, i + 1, k.decode("utf-8", "replace"), c) for i, (k, c) in enumerate(ranked)]
    assert _bag(topic_stats.hot_keys_per_partition(spark, sf).collect()) == _bag(expected)


def test_approximate_profiles_within_bounds(spark, sf):
    tr = _pd(sf, "topic_records")
    exact = {}
    for (t, p), g in tr.groupby(["topic", "partition"]):
        exact[(t, p)] = (len(g), len({bytes(k) for k in g.key if k is not None}))
    for r in topic_stats.approx_distinct_keys(spark, sf).collect():
        n, keys = exact[(r.topic, r.partition)]
        assert r.records == n and abs(r.approx_keys - keys) <= 0.05 * keys
    for r in topic_stats.value_size_quantiles(spark, sf).collect():
        sizes = sorted(len(bytes(v)) for v in tr[tr.topic == r.topic].value if v is not None)
        n = len(sizes)
        assert r.n == n
        for q, s in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = sizes.index(s) + 1, n - sizes[::-1].index(s)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1
    heavy = {(r.topic, r.key): r.approx_records for r in topic_stats.approx_heavy_keys(spark, sf).collect()}
    keyed = tr[tr.key.notna()]
    for t, g in keyed.groupby("topic"):
        n = len(g)
        for k, c in Counter(bytes(x) for x in g.key).items():
            name = k.decode("utf-8", "replace")
            if c >= 0.01 * n:
                assert abs(heavy[(t, name)] - c) <= 0.005 * n
            if c < 0.005 * n:
                assert (t, name) not in heavy


def test_column_stats(spark, sf):
    ob = _pd(sf, "outbox_records")
    got = {r.column_name: r for r in topic_stats.column_stats(spark, sf).collect()}
    for c in ["record_id", "topic", "key", "value", "partition"]:
        vals = [_none(v) for v in ob[c]]
        present = [v for v in vals if v is not None]
        r = got[c]
        assert r.rows == len(ob) and r.nulls == len(vals) - len(present)
        if c in ("topic", "key", "value"):
            assert (r.min_value, r.max_value) == (min(present), max(present))
        else:
            assert (r.min_value, r.max_value) == (str(int(min(present))), str(int(max(present))))
        distinct = len(set(present))
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct


def test_from_cells(spark, sf):
    cp = _pd(sf, "cell_puts")
    cp = cp[cp.family.isin(["base_info", "extra_info"]) & cp.value.notna()]
    best = {}
    for rk, fam, q, v, val in zip(cp.row_key, cp.family, cp.qualifier, cp.version, cp.value):
        cur = best.get((rk, fam, q))
        if cur is None or (v, val) > cur:
            best[(rk, fam, q)] = (v, val)
    rows = {}
    for (rk, fam, q), (_, val) in best.items():
        rows.setdefault(rk, {"base_info": {}, "extra_info": {}})[fam][q] = val
    got = {r.row_key: (r.base_info, r.extra_info) for r in cells.from_cells(spark, sf).collect()}
    assert got == {rk: (f["base_info"] or None, f["extra_info"] or None) for rk, f in rows.items()}


def test_merge_cells_into_profiles(spark, sf, scratch):
    pr = _pd(sf, "profile_rows").drop_duplicates(["row_key"])
    cp = _pd(sf, "cell_puts")
    fields = {"base_info": ["name", "age", "gender", "city"], "extra_info": ["job", "hobby", "email"]}
    best = {}

    def offer(rk, fam, q, version, value, from_profile):
        key = (rk, fam, q)
        cand = (version, from_profile, value)
        if key not in best or cand > best[key]:
            best[key] = cand

    row_version = {}
    for rk, b, e, v in zip(pr.row_key, pr.base_info, pr.extra_info, pr.version):
        row_version[rk] = v
        for fam, st in (("base_info", b), ("extra_info", e)):
            if st is None:
                continue
            for q in fields[fam]:
                if st[q] is not None and not (isinstance(st[q], float) and math.isnan(st[q])):
                    offer(rk, fam, q, v, str(int(st[q])) if q == "age" else st[q], 1)
    for rk, fam, q, v, val in zip(cp.row_key, cp.family, cp.qualifier, cp.version, cp.value):
        if fam in fields and q in fields[fam] and val is not None:
            offer(rk, fam, q, v, val, 0)
    expected = {}
    for rk in set(row_version) | {k[0] for k in best}:
        out = {}
        versions = [row_version[rk]] if rk in row_version else []
        for fam, qs in fields.items():
            vals = {}
            for q in qs:
                w = best.get((rk, fam, q))
                if w:
                    versions.append(w[0])
                    v = w[2]
                    if q == "age":
                        try:
                            v = int(v.strip())
                        except ValueError:
                            v = None
                    vals[q] = v
                else:
                    vals[q] = None
            out[fam] = tuple(vals[q] for q in qs) if any(x is not None for x in vals.values()) else None
        expected[rk] = (out["base_info"], out["extra_info"], max(versions))
    got = {
        r.row_key: (None if r.base_info is None else tuple(r.base_info), None if r.extra_info is None else tuple(r.extra_info), r.version)
        for r in cells.merge_cells_into_profiles(spark, sf, table_dir=f"{scratch}/m").collect()
    }
    assert got == expected


def test_device_readings(spark, sf):
    import re

    from recordweave.plans import payloads

    tr = _pd(sf, "topic_records")
    tr = tr[tr.topic == "iot-telemetry"].drop_duplicates(["topic", "partition", "offset"])
    pattern = re.compile(payloads.TELEMETRY)
    groups = {}
    for k, ts, v in zip(tr.key, tr.timestamp, tr.value):
        hour = pd.Timestamp(ts).tz_convert("UTC").floor("h").tz_localize(None).to_pydatetime()
        m = pattern.match(brute.text(v) or "")
        g = groups.setdefault((brute.text(k), hour), [0, 0, [], []])
        g[0] += 1
        if m:
            g[2].append(float(m.group(1)))
            g[3].append(float(m.group(2)))
        else:
            g[1] += 1
    got = {(r.device, r.hour): r for r in payloads.device_readings(spark, sf).collect()}
    assert set(got) == set(groups)
    for key, (n, bad, temps, hums) in groups.items():
        r = got[key]
        assert (r.readings, r.unreadable) == (n, bad)
        assert (r.avg_temp is None) == (not temps) and (not temps or abs(r.avg_temp - sum(temps) / len(temps)) < 1e-9)
        assert (r.avg_hum is None) == (not hums) and (not hums or abs(r.avg_hum - sum(hums) / len(hums)) < 1e-9)
