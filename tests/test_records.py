from pyspark.sql import functions as F

from recordweave.operators import records as rec
from recordweave.operators.codec import FlaggedLengthCodec, apply_codec
from recordweave.operators.delivery import ack_counts
from recordweave.sources.topics import read_topics


def test_topic_pattern_matches_whole_names(spark):
    df = spark.createDataFrame([(t,) for t in ["test", "test-1", "test-2", "Test", "mytest"]], "topic string")
    assert [r.topic for r in read_topics(df, pattern="test.*").collect()] == ["test", "test-1", "test-2"]
    assert [r.topic for r in read_topics(df, topics=["Test"]).collect()] == ["Test"]


def test_prefix_values(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "value string")
    assert [r.value for r in rec.prefix_values(df).collect()] == ["prefix1-a", "prefix1-", "prefix1-null"]


def test_chain_skips_a_failing_step(spark):
    df = spark.createDataFrame([("a",)], "value string")
    steps = [
        lambda v: (F.lit(True), F.concat(F.lit("1-"), v)),
        lambda v: (F.lit(False), F.upper(v)),
        lambda v: (F.lit(True), F.concat(F.lit("2-"), v)),
    ]
    row = rec.apply_chain(df, steps).first()
    assert (row.value, row.failed_steps) == ("2-1-a", 1)


def test_ack_ratio(spark):
    # Made-up acknowledgements: three successes and one failure.
    df = spark.createDataFrame([("t", None), ("t", None), ("t", None), ("t", "timeout")], "topic string, error string")
    row = ack_counts(df, "topic").first()
    assert (row.successes, row.failures, row.success_ratio) == (3, 1, 0.75)
    empty = ack_counts(df.where(F.lit(False)))
    assert empty.first().success_ratio is None


def test_codec_keeps_null_and_empty_apart(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "", None), (3, "ключ", "a\tb ")], "id int, key string, value string")
    got = apply_codec(df, FlaggedLengthCodec(), ["key", "value"], keep=["id"]).collect()
    assert [(r.key, r.value) for r in got] == [(None, ""), ("", None), ("ключ", "a\tb ")]
    assert [r.encoded_bytes for r in got] == [10, 10, 10 + len("ключ".encode()) + 4]


def test_long_chain_is_planned_quickly(spark):
    import time

    steps = [lambda v, i=i: (F.length(v) % 3 != i % 3, F.concat(v, F.lit(str(i % 10)))) for i in range(20)]
    started = time.monotonic()
    row = rec.apply_chain(spark.createDataFrame([("ab",)], "value string"), steps).first()
    taken = time.monotonic() - started
    value, failed = "ab", 0
    for i in range(20):
        if len(value) % 3 != i % 3:
            value += str(i % 10)
        else:
            failed += 1
    assert (row["value"], row["failed_steps"]) == (value, failed)
    assert taken < 10
