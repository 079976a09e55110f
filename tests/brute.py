"""Plain-Python versions of the computations, used to check the Spark jobs."""

from __future__ import annotations

import itertools


def java_hash(s: str | None) -> int:
    if s is None:
        return 0
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def spread(s: str | None) -> int:
    u = java_hash(s) & 0xFFFFFFFF
    v = u ^ (u >> 16)
    return v - (1 << 32) if v >= 1 << 31 else v


def suffix_partition(s: str | None, n: int) -> int | None:
    if s is None:
        return None
    b = s.encode("utf-16-be")
    if len(b) < 8:
        return None
    c = [int.from_bytes(b[len(b) - 8 + 2 * i : len(b) - 6 + 2 * i], "big") for i in range(4)]
    h = 29791 * c[0] + 961 * c[1] + 31 * c[2] + c[3]
    return (h ^ (h >> 16)) % n


def nonadjacent(xs: list[int]) -> int:
    take, skip = 0, 0
    for x in xs:
        take, skip = skip + x, max(take, skip)
    return max(take, skip)


def nonadjacent_circular(xs: list[int]) -> int:
    if len(xs) == 1:
        return xs[0]
    if not xs:
        return 0
    return max(nonadjacent(xs[1:]), nonadjacent(xs[:-1]))


def best_fill(ws: list[int], cap: int) -> int:
    reach = {0}
    for w in ws:
        reach |= {s + w for s in reach if s + w <= cap}
    return max(reach)


def best_fill_exhaustive(ws: list[int], cap: int) -> int:
    best = 0
    for r in range(len(ws) + 1):
        for comb in itertools.combinations(ws, r):
            if sum(comb) <= cap:
                best = max(best, sum(comb))
    return best


def lru(items: list, k: int) -> list:
    order: list = []
    for it in items:
        if it in order:
            order.remove(it)
        order.insert(0, it)
    return order[:k]


def route(records, counts):
    """Producer routing over (record_id, topic, key, partition) tuples: {record_id: (partition, rule)}."""
    out = {}
    keyless = {}
    for rid, topic, key, explicit in sorted(records, key=lambda r: r[0]):
        n = counts.get(topic)
        if explicit is not None:
            out[rid] = (explicit, "explicit") if n is not None and 0 <= explicit < n else (None, "invalid")
        elif key is not None:
            out[rid] = (spread(key) % n, "key")
        else:
            r = keyless.get(topic, 0)
            keyless[topic] = r + 1
            out[rid] = (r % n, "round_robin")
    return out


def lines(body):
    pieces = body.split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def record_line(p, k, o, v):
    def s(x):
        return "null" if x is None else str(x)

    return f"partition:{s(p)}\t key:{s(k)}\t offset{s(o)}\t value{s(v)}"


def length_prefixed(*fields):
    out = b""
    for f in fields:
        b = (f or "").encode("utf-8")
        out += len(b).to_bytes(4, "big") + b
    return out
