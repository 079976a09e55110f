import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from recordweave.operators.sequencing import rank_within, running_max_before


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _skewed(spark, n=3000, seed=3):
    # One hot group holding most rows, several small ones and a null group.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c", None])
        rows.append((g, i * 7 + rng.randint(0, 6), rng.randint(-5, 5), rng.choice([None, "x", "y"])))
    return spark.createDataFrame(rows, "g string, o long, v long, k string")


def test_rank_within_equals_row_number(spark):
    df = _skewed(spark)
    got = rank_within(df, ["g"], ["o"], out="r", rows_per_range=97)
    expected = df.withColumn("r", (F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1).cast("long"))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_running_max_before_equals_window(spark):
    df = _skewed(spark)
    got = running_max_before(df, ["g"], "o", "v", out="m", rows_per_range=53)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("m", F.max("v").over(w))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_previous_distinct_within_equals_dedupe_then_lag(spark):
    from recordweave.operators.sequencing import previous_distinct_within

    base = _skewed(spark)
    # Copies: every fifth row appears three times.
    df = base.unionByName(base.where(F.col("o") % 5 == 0)).unionByName(base.where(F.col("o") % 5 == 0))
    got = previous_distinct_within(df, ["g"], "o", ["v", "k"], out="p", first_col="first", rows_per_range=61)
    firsts = got.where("first").drop("first")
    assert firsts.count() == base.count()
    w = Window.partitionBy("g").orderBy("o")
    expected = base.withColumn("p", F.lag(F.struct("v", "k")).over(w))
    assert _rows(firsts.select(*expected.columns)) == _rows(expected)


def test_running_max_skips_copies_with_first_flag(spark):
    base = _skewed(spark)
    df = base.unionByName(base.where(F.col("o") % 3 == 0))
    got = running_max_before(df, ["g"], "o", "v", out="m", rows_per_range=41, first_col="first").where("first").drop("first")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = base.withColumn("m", F.max("v").over(w))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_hot_group_is_split_into_bounded_ranges(spark):
    from recordweave.operators.sequencing import range_buckets

    # One group holds a third of the rows; ranges of at most about 500 rows are asked for.
    rows = [("hot", i) for i in range(6000)] + [(f"g{i % 40}", i) for i in range(12000)]
    df = spark.createDataFrame(rows, "g string, o long")
    sizes = range_buckets(df, ["g"], "o", rows_per_range=500).groupBy("g", "_bucket").count()
    hot = sizes.where(F.col("g") == "hot").collect()
    assert len(hot) == 12
    assert max(r["count"] for r in sizes.collect()) <= 501


def test_an_outlier_leaves_ranges_near_the_asked_size(spark):
    from recordweave.operators.sequencing import range_buckets

    df = spark.range(10_000).selectExpr("'a' AS g", "id AS o").union(spark.sql("SELECT 'a', 1000000000000"))
    sizes = [r["count"] for r in range_buckets(df, ["g"], "o", rows_per_range=500).groupBy("_bucket").count().collect()]
    assert max(sizes) <= 501 and len(sizes) == 21
    # Larger ranges are cut by a sample, here one row in 19 of text keys that all begin alike.
    keys = spark.range(100_000).selectExpr("'a' AS g", "concat('key-', lpad(id * id, 12, '0')) AS o")
    sizes = [r["count"] for r in range_buckets(keys, ["g"], "o", rows_per_range=5_000).groupBy("_bucket").count().collect()]
    assert max(sizes) < 6_500 and len(sizes) in range(17, 25)


def test_rows_are_sorted_once(spark):
    from recordweave.operators.sequencing import previous_distinct_within

    df = spark.range(1000).selectExpr("id % 3 AS g", "id AS o", "id * 7 AS v")
    seen = running_max_before(df, ["g"], "o", "v", small_groups=True)
    before = previous_distinct_within(df, ["g"], "o", ["v"], small_groups=True)
    for result in (seen, before):
        plan = result._jdf.queryExecution().executedPlan().toString()
        # Other sorts are for the sampled rows and for the one row per range.
        sorted_rows = [line for line in plan.splitlines() if re.search(r"Sort \[g#\d+L?[^,]*, _bucket#\d+L?[^,]*, o#", line)]
        assert len(sorted_rows) == 1, plan
