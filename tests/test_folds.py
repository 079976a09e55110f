import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordweave.operators import folds
from tests import brute


def _seq_df(spark, seqs, value_type="bigint"):
    cast = float if value_type == "double" else int
    rows = [(g, i, cast(v)) for g, seq in enumerate(seqs) for i, v in enumerate(seq)]
    return spark.createDataFrame(rows, f"g long, pos long, v {value_type}")


def _by_group(df, col):
    return {r.g: r[col] for r in df.collect()}


def test_majority_examples(spark):
    seqs = [[3, 2, 3], [2, 2, 1, 1, 1, 2, 2], [10, 9, 9, 9, 10], [1, 2, 2, 1], [1, 2, 3]]
    df = _seq_df(spark, seqs).withColumn("v", F.col("v").cast("string"))
    got = _by_group(folds.majority(df, ["g"], "v"), "majority")
    assert got == {0: "3", 1: "2", 2: "9", 3: None, 4: None}


def test_majority_ignores_nulls_and_all_null_group(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (1, None), (2, None)], "g long, v string")
    assert _by_group(folds.majority(df, ["g"], "v"), "majority") == {1: "a", 2: None}


def test_mode_examples_and_tie_rule(spark):
    seqs = [[3, 2, 3], [2, 2, 1, 1, 1, 2, 2], [10, 9, 9, 9, 10], [1, 2, 2, 1], [1, 2, 3]]
    df = _seq_df(spark, seqs).withColumn("v", F.col("v").cast("string"))
    got = _by_group(folds.most_frequent(df, ["g"], "v", "pos"), "mode")
    assert got == {0: "3", 1: "2", 2: "9", 3: "2", 4: "1"}


def test_nonadjacent_examples(spark):
    seqs = [[1, 2, 3, 1], [2, 7, 9, 3, 1], [5], [4, 9]]
    got = _by_group(folds.max_nonadjacent_sum(_seq_df(spark, seqs), ["g"], "v", ["pos"]), "best")
    assert got == {0: 4, 1: 12, 2: 5, 3: 9}


def test_nonadjacent_negative_gives_null(spark):
    got = _by_group(folds.max_nonadjacent_sum(_seq_df(spark, [[1, -2, 3]]), ["g"], "v", ["pos"]), "best")
    assert got == {0: None}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.integers(0, 50), min_size=1, max_size=40), min_size=1, max_size=6), st.integers(1, 7))
def test_nonadjacent_matches_brute_force_for_any_range_size(spark, seqs, fold_rows):
    # Small ranges split each group into many folded pieces combined through two tree levels.
    df = _seq_df(spark, seqs)
    got = _by_group(folds.max_nonadjacent_sum(df, ["g"], "v", ["pos"], fold_rows=fold_rows, fanout=2), "best")
    assert got == {g: brute.nonadjacent(s) for g, s in enumerate(seqs)}


def test_circular_examples(spark):
    seqs = [[2, 3, 2], [1, 2, 3, 1], [1, 2, 1, 1], [2, 7, 9, 3, 1], [5], [4, 9]]
    df = spark.createDataFrame([(g, s) for g, s in enumerate(seqs)], "g long, xs array<long>")
    got = _by_group(df.select("g", folds.circular_nonadjacent_sum(F.col("xs")).alias("best")), "best")
    assert got == {0: 3, 1: 4, 2: 3, 3: 11, 4: 5, 5: 9}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), min_size=1, max_size=24), min_size=1, max_size=5))
def test_circular_matches_brute_force(spark, seqs):
    df = spark.createDataFrame([(g, s) for g, s in enumerate(seqs)], "g long, xs array<long>")
    got = _by_group(df.select("g", folds.circular_nonadjacent_sum(F.col("xs")).alias("best")), "best")
    assert got == {g: brute.nonadjacent_circular(s) for g, s in enumerate(seqs)}


def test_best_fill_examples(spark):
    seqs = [[3, 2, 5, 5, 3], [6, 5, 4, 8, 8], [10, 11]]
    df = _seq_df(spark, seqs, "double")
    assert _by_group(folds.best_fill(df, ["g"], "v", 9), "best") == {0: 8, 1: 9, 2: 0}


def test_best_fill_null_weights_and_large_group(spark):
    rng = random.Random(5)
    big = [rng.randint(1, 50) for _ in range(5000)]
    rows = [(0, float(w)) for w in big] + [(1, None), (2, 7.0), (2, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    assert _by_group(folds.best_fill(df, ["g"], "v", 100), "best") == {0: 100, 1: 0, 2: 7}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), min_size=0, max_size=9), min_size=1, max_size=5), st.integers(1, 60))
def test_best_fill_matches_exhaustive(spark, seqs, cap):
    rows = [(g, float(w)) for g, s in enumerate(seqs) for w in s]
    if not rows:
        return
    df = spark.createDataFrame(rows, "g long, v double")
    got = _by_group(folds.best_fill(df, ["g"], "v", cap), "best")
    assert got == {g: brute.best_fill_exhaustive(s, cap) for g, s in enumerate(seqs) if s}


def test_recent_distinct_example(spark):
    df = _seq_df(spark, [[1, 2, 3, 4, 5, 2, 6]]).withColumn("v", F.col("v").cast("string"))
    rows = folds.recent_distinct(df, ["g"], "v", ["pos"], 5).orderBy("rank").collect()
    assert [r.v for r in rows] == ["6", "2", "5", "4", "3"]
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=1, max_size=30), min_size=1, max_size=4))
def test_recent_distinct_matches_lru(spark, seqs):
    df = _seq_df(spark, seqs)
    got = {}
    for r in folds.recent_distinct(df, ["g"], "v", ["pos"], 5).orderBy("g", "rank").collect():
        got.setdefault(r.g, []).append(r.v)
    assert got == {g: brute.lru(s, 5) for g, s in enumerate(seqs)}


def test_folds_do_not_depend_on_input_partitioning(spark):
    rng = random.Random(11)
    seqs = [[rng.randint(0, 30) for _ in range(rng.randint(1, 60))] for _ in range(12)]
    base = _seq_df(spark, seqs)
    results = []
    for parts in (1, 5, 17):
        df = base.repartition(parts)
        best = _by_group(folds.max_nonadjacent_sum(df, ["g"], "v", ["pos"], fold_rows=4, fanout=3), "best")
        fill = _by_group(folds.best_fill(df, ["g"], "v", 40), "best")
        mode = _by_group(folds.most_frequent(df.withColumn("v", F.col("v").cast("string")), ["g"], "v", "pos"), "mode")
        results.append((best, fill, mode))
    assert results[0] == results[1] == results[2]
    assert results[0][0] == {g: brute.nonadjacent(s) for g, s in enumerate(seqs)}
