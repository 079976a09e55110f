"""Hard negatives: for an anchor and a row alike by label, the other rows that score nearly as high.

The score is the inner product of vectors in whole numbers. Anchors go to all tasks in blocks
of bounded size and meet the rows there in a threshold join: rows are indexed
by dimension, but a row's last dimensions are left out while their norm is too small to
reach the threshold alone. Partial scores are summed over the index, pairs that the norms of the
left-out dimensions cannot lift over the threshold are dropped, and only the rest
is scored in full. Each anchor has windows of scores to fill with a few rows: if some
stay unfilled, the join runs again for them with a lower threshold, down to the end of
the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.session import job_dir, materialize

BLOCK_BYTES = 4 << 20
INDEX_STEP = 8
# Thresholds of a window's first searches, as shares of the anchor's own score and of the positive's score.
POSITIVE_STARTS = (0.8, 0.4)
NEGATIVE_START = 0.95


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, of rows that have all of them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    return rows.where(finite).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def _suffix_norms(rows: np.ndarray) -> np.ndarray:
    """Norm of each row from every dimension on, and 0 behind the last one."""
    squares = np.cumsum((rows * rows)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def pairs_above(queries: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, score`` of all pairs whose inner product is at least the query's ``least``."""
    query_norms, row_norms = _suffix_norms(queries), _suffix_norms(rows)
    reach = np.min(least / np.maximum(query_norms[:, 0], 1))
    indexed = (row_norms >= reach).sum(axis=1).clip(max=rows.shape[1]) if reach > 0 else np.full(len(rows), rows.shape[1])
    # Rows with more indexed dimensions come first, so each dimension lists a leading part of the rows.
    order = np.argsort(-indexed, kind="stable")
    rows, row_norms, indexed = rows[order], row_norms[order], indexed[order]
    partial = np.zeros((len(queries), len(rows)))
    for start in range(0, rows.shape[1], INDEX_STEP):
        listed = int((indexed > start).sum())
        partial[:, :listed] += queries[:, start : start + INDEX_STEP] @ rows[:listed, start : start + INDEX_STEP].T
    steps = np.minimum(-(-indexed // INDEX_STEP) * INDEX_STEP, rows.shape[1])
    partial += query_norms[:, steps] * row_norms[np.arange(len(rows)), steps] + 0.5
    query, row = np.nonzero(partial >= least[:, None])
    scores = np.concatenate([np.einsum("ij,ij->i", queries[query[i : i + 65536]], rows[row[i : i + 65536]]) for i in range(0, max(len(query), 1), 65536)])
    reached = scores >= least[query]
    return query[reached], order[row[reached]], scores[reached]


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` records of each window, higher scores and then lower ids first."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["slot"], found["query"]))]
    starts = np.flatnonzero(np.diff(found["query"] * 64 + found["slot"], prepend=-1))
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(starts, append=len(found)))
    return found[rank < k]


_FOUND = np.dtype([("query", "i8"), ("slot", "i8"), ("vec_id", "i8"), ("score", "f8")])


def fill_windows(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``query, slot, vec_id, score, rank``: the first ``k`` rows of each window of every anchor.

    ``low`` and ``high`` have a line per anchor and a column per window; a window with ``low > high`` is not searched.
    Each task hands on at most ``k`` rows of a window.
    """
    active = np.flatnonzero((low <= high).any(axis=1))
    least = np.where(low <= high, low, np.inf).min(axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty(0, _FOUND)
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for start in range(0, len(batch), 2048):
                fitting = start + np.flatnonzero(lengths[start : start + 2048] == vectors.shape[1])
                if not len(fitting):
                    continue
                part = batch.take(pa.array(fitting))
                row_ids, row_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                matrix = part["vector"].flatten().to_numpy().reshape(len(part), -1)
                for some in np.array_split(active, math.ceil(len(active) / 1024)):
                    query, row, score = pairs_above(vectors[some], least[some], matrix)
                    query = some[query]
                    fits = ((row_labels[row] == labels[query]) == same_label) & (row_ids[row] != ids[query])
                    query, row, score = query[fits], row[fits], score[fits]
                    for slot in range(low.shape[1]):
                        inside = (score >= low[query, slot]) & (score <= high[query, slot])
                        more = np.empty(int(inside.sum()), _FOUND)
                        more["query"], more["slot"], more["vec_id"], more["score"] = query[inside], slot, row_ids[row[inside]], score[inside]
                        found = _first(np.concatenate((found, more)), k) if len(more) else found
        yield pa.RecordBatch.from_arrays([pa.array(found[name]) for name in _FOUND.names], names=list(_FOUND.names))

    best = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "vec_id")
    result = rows.mapInArrow(search, "query bigint, slot bigint, vec_id bigint, score double")
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _block_negatives(rows: DataFrame, anchors: list, positives: int, negatives: int, percent: int) -> list[DataFrame]:
    """Parts of the result for anchors of one vector length."""
    spark, store = rows.sparkSession, lambda df: materialize(df, job_dir(rows.sparkSession, "score_windows"))
    ids, labels = (np.array([row[name] for row in anchors], np.int64) for name in ("vec_id", "label"))
    vectors = np.array([row["vector"] for row in anchors], np.float64).reshape(len(anchors), -1)
    own = (vectors * vectors).sum(axis=1)[:, None]

    chosen = {}
    for share in (*POSITIVE_STARTS, None):
        waiting = np.array([len(chosen.get(i, ())) < positives for i in range(len(ids))])[:, None]
        if not waiting.any():
            break
        low = np.where(waiting, own * share if share else -np.inf, np.inf)
        found = fill_windows(rows, ids, labels, vectors, low, np.where(waiting, np.inf, -np.inf), True, positives)
        chosen |= {i: [] for i in np.flatnonzero(waiting).tolist()}
        for row in store(found).orderBy("query", "rank").toLocalIterator():
            chosen[row["query"]].append((row["vec_id"], row["score"]))

    high = np.full((len(ids), positives), -np.inf)
    for i, partners in chosen.items():
        high[i, : len(partners)] = [score for _, score in partners]
    # Below 0, the given share of a score lies above the score itself, so those windows are empty.
    last = np.where(high >= 0, np.ceil(np.where(high >= 0, high, 0) * percent / 100), np.inf)
    pairs = [(i, slot, int(ids[i]), partner, int(score)) for i, partners in chosen.items() for slot, (partner, score) in enumerate(partners)]
    named = spark.createDataFrame(pairs, "query bigint, slot bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    parts = []
    for low in (np.maximum(last, np.ceil(high * NEGATIVE_START)), last):
        if not (low <= high).any():
            continue
        found = store(fill_windows(rows, ids, labels, vectors, low, high, False, negatives))
        if low is not last:
            filled = found.where(F.col("rank") == negatives).select("query", "slot")
            full = np.array([tuple(row) for row in filled.toLocalIterator()], np.int64).reshape(-1, 2)
            found = found.join(filled, ["query", "slot"], "left_semi")
            last[full[:, 0], full[:, 1]] = np.inf
        parts.append(
            found.join(named, ["query", "slot"]).select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
            )
        )
    return parts


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows of ``vec_id, label, embedding``.

    The positives of an anchor are the ``positives`` best other rows of its label. The negatives
    of an anchor and a positive are the ``negatives`` best rows of other labels that score at most as high as the positive and
    at least ``percent`` of it. Ties go to the lower id. Scores are inner products of
    the components times ``scale``, rounded down; they must stay below 2**53. Rows with a null id or label,
    a null vector, or a component that is null or not finite take no part. Vectors are compared with those of
    their own length. A row that is repeated counts as often as it stands.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors, scale), job_dir(spark, "whole_vectors"))
    anchors = rows.where(is_anchor)
    parts = []
    for length, size in anchors.groupBy(F.size("vector")).agg(F.sum(16 + 8 * F.size("vector"))).orderBy(F.size("vector")).collect():
        blocks = math.ceil(size / block_bytes)
        for block in range(blocks):
            chosen = anchors.where((F.size("vector") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).orderBy("vec_id").collect()
            parts += _block_negatives(rows, chosen, positives, negatives, percent) if chosen else []
    empty = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    return reduce(DataFrame.unionByName, parts, empty)
