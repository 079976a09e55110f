"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordweave.llm.hard_negatives import hard_negatives, pairs_above

KINDS = "vec_id bigint, label int, embedding array<float>, score string"


def _brute(rows, positives=5, negatives=5):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, a in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(a))
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            fitting = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("share", [-np.inf, 0.1, 0.5, 0.9])
def test_threshold_join_finds_all_pairs(share):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    queries, rows = (np.floor(256 * (centres[rng.integers(0, 6, n)] + rng.normal(size=(n, 20)) * 0.4)) for n in (30, 400))
    rows[:, 12:] *= rng.random((400, 1)) < 0.5
    least = (queries * queries).sum(axis=1) * share
    expected = {(q, r): s for (q, r), s in np.ndenumerate(queries @ rows.T) if s >= least[q]}
    query, row, score = pairs_above(queries, least, rows)
    assert dict(zip(zip(query.tolist(), row.tolist()), score.tolist())) == expected


def _rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 12)) / 3
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 5] + rng.normal(size=12) * 0.1).tolist(), "x") for i in range(300)]
    # Equal vectors, a label of its own, lone and odd rows.
    rows += [(400 + i, i % 2, [0.5] * 12, "x") for i in range(40)] + [(500, 9, [0.1] * 12, "x"), (510, 1, [0.0] * 12, "x"), (520, 1, [1.0, 2.0], "x"), (521, 1, [1.0, 1.0], "x"), (522, 2, [1.0, 1.0], "x")]
    return rows + [(600, None, [0.1] * 12, "x"), (610, 1, None, "x"), (620, 1, [None] * 12, "x"), (630, 1, [float("nan")] * 12, "x"), (640, 1, [float("inf")] * 12, "x"), (None, 1, [0.5] * 12, "x"), (650, 1, [], "x")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2500])
def test_hard_negatives_equal_all_pairs(spark, block_bytes):
    vectors = spark.createDataFrame(_rows(), KINDS).repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, found)) == _brute(_rows())


def test_no_anchors(spark):
    vectors = spark.createDataFrame(_rows()[:20], KINDS)
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
