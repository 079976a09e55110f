"""Runs of periodically repeated words in documents, such as a sentence that a crawler or a model repeated.

A run is a stretch of words that repeats with a period and that no neighbouring
word continues. Every run holds a Lyndon word of the length of its period: the
least rotation of what it repeats, by some order of the words or by the reverse
order. The first phase of Baier's suffix sorting groups all positions by the longest
Lyndon word that starts there. It is done for both orders, and each word that stands
three times in a row is then extended to both sides for as long as the words agree
with those one period away.

After the first period of a run, each of its words stands again within a period.
Only stretches of such words are grouped, which leaves out most of ordinary text.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.llm.texts import id_text_pieces

LEAST_WORDS, LEAST_REPEATS = 6, 4


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place, by the grouping phase of Baier's suffix sorting.

    Groups start as equal words and are taken from the highest to the lowest. Every
    member extends the nearest earlier place of a lower group by its own word;
    places that are extended equally often leave their group for a new one just above it.
    """
    members: dict[int, list[int]] = defaultdict(list)
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    order = sorted(members)
    renamed = {rank: group for group, rank in enumerate(order)}
    groups = [members[rank] for rank in order]
    length = [1] * len(groups)
    lower = list(range(-1, len(groups) - 1))
    higher = [*range(1, len(groups)), -1]
    group_of = [renamed[rank] for rank in ranks]
    found, before, current = [0] * len(ranks), [-1] * len(ranks), len(groups) - 1
    while current >= 0:
        own, extended = length[current], []
        for place in sorted(x for x in groups[current] if group_of[x] == current):
            earlier = place - 1
            while earlier >= 0 and found[earlier]:
                earlier = before[earlier]
            before[place], found[place] = earlier, own
            if earlier >= 0:
                extended.append(earlier)
        moved = defaultdict(list)
        for place, times in Counter(extended).items():
            moved[-times, group_of[place]].append(place)
        for (times, old), places in sorted(moved.items()):
            new, above = len(groups), higher[old]
            groups.append(places)
            length.append(length[old] - times * own)
            lower.append(old)
            higher.append(above)
            higher[old], lower[above] = new, new
            for place in places:
                group_of[place] = new
        groups[current] = []
        current = lower[current]
    return found


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal elements at the start of two arrays of one length, in blocks that double."""
    start, block = 0, 64
    while start < len(left):
        differ = np.flatnonzero(left[start : start + block] != right[start : start + block])
        if len(differ):
            return start + int(differ[0])
        start, block = start + block, block * 2
    return len(left)


def _runs_of_order(words: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[int, int, int]]:
    root = np.array(lyndon_lengths(ranks.tolist()))
    places = np.arange(len(root))
    places = places[places + 2 * root < len(root)]
    period = root[places]
    places = places[(root[places + period] == period) & (root[places + 2 * period] == period)]
    ends: dict[int, int] = {}
    for place in places.tolist():
        p = int(root[place])
        if place + p > ends.get(p, 0):
            end = place + p + _agreeing(words[place:-p], words[place + p :])
            start = place - _agreeing(words[:place][::-1], words[p : place + p][::-1])
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * p):
                ends[p] = end
                yield start, end - start, p


def _recurring_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Separate stretches that hold all runs: from its first repeat on, a run's words recur within its period."""
    order = np.argsort(words, kind="stable")
    since = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    since[order[1:][same]] = (order[1:] - order[:-1])[same]
    found, shortest = [], 1
    while shortest * LEAST_REPEATS <= len(words):
        longest = 2 * shortest - 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], since <= longest, [False]))))
        starts, ends = edges[::2], edges[1::2]
        enough = ends - starts >= max(LEAST_WORDS - longest, (LEAST_REPEATS - 1) * shortest)
        found += zip(np.maximum(starts[enough] - longest, 0).tolist(), ends[enough].tolist())
        shortest *= 2
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of six words or more and four periods or more, by start and period.

    ``words`` has one whole number per word.
    """
    found = set()
    for start, end in _recurring_stretches(words):
        part = words[start:end]
        for ranks in (part, -part):
            found |= {(start + first, length, period) for first, length, period in _runs_of_order(part, ranks)}
    return sorted(found, key=lambda run: (run[0], run[2]))


def _described(text: bytes | None) -> tuple:
    words = text.split() if text else []
    numbers: dict[bytes, int] = {}
    runs = word_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
    repeated = np.zeros(len(words), bool)
    for start, length, period in runs:
        repeated[start + period : start + length] = True
    kept = [word for word, drop in zip(words, repeated.tolist()) if not drop] if runs else words
    top = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2])) if runs else (None, None, None)
    return len(runs), *top, runs, b" ".join(kept)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_runs, start, length, period, runs, collapsed`` of every row of ``doc_id, text``.

    ``runs`` lists start, length and period of each run of at least six words that
    repeats four times or more, counted in words from 0. The three columns before it
    tell the run with most repeats, the first of equals, and are null without a run.
    ``collapsed`` is the text with one period of every run, its words joined by single
    spaces. Texts that are null or have no words have no runs and collapse to an empty
    text. Each row is judged by itself: null and repeated ids are kept as they are.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_text_pieces(batches, 128):
            count, start, length, period, runs, collapsed = zip(*map(_described, texts))
            columns = [pa.array(x, pa.int64()) for x in (count, start, length, period)]
            runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in x] for x in runs], pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])))
            yield pa.RecordBatch.from_arrays(
                [ids, *columns, runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_runs", "start", "length", "period", "runs", "collapsed"],
            )

    kinds = "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, kinds)


def run_digests(found: DataFrame) -> DataFrame:
    """The result of :func:`repeated_runs` with checksums in place of the list of runs and the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        "doc_id", "n_runs", "start", "length", "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
