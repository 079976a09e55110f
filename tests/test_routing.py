from pyspark.sql import functions as F

LAYOUT = {"t": 3, "u": 1}


def _outbox(spark):
    # Made-up outgoing records covering every routing rule.
    rows = [
        (1, "t", "k1", None),
        (2, "t", None, None),
        (3, "t", None, 2),
        (4, "t", None, -1),
        (5, "t", "", None),
        (6, "t", None, None),
        (7, "t", None, 5),
        (8, "u", None, None),
        (9, "t", None, None),
        (10, "t", "😀abc", None),
    ]
    return spark.createDataFrame(rows, "record_id long, topic string, key string, partition int")


def test_generate_records(spark):
    from recordweave.sources.topics import generate_records

    rows = generate_records(spark, "test-2", 100).collect()
    assert len(rows) == 100 and rows[0].key == "0" and rows[99].value == "test-2-99"


def test_read_from_positions_reset_policies(spark):
    from recordweave.operators.consumers import read_from_positions

    # Made-up records of two partitions and a commit log covering only partition 0.
    recs = spark.createDataFrame(
        [("t", p, o, None, None) for p in (0, 1) for o in range(10)], "topic string, partition int, offset long, key binary, value binary"
    )
    commits = spark.createDataFrame(
        [("g", "t", 0, 6, "2026-09-01 00:00:00"), ("g", "t", 0, 4, "2026-09-02 00:00:00")],
        "group_id string, topic string, partition int, committed_offset long, commit_ts string",
    ).withColumn("commit_ts", F.to_timestamp("commit_ts"))
    earliest = read_from_positions(recs, commits, "g", "earliest").collect()
    assert sorted(r.offset for r in earliest if r.partition == 0) == list(range(4, 10))
    assert sorted(r.offset for r in earliest if r.partition == 1) == list(range(10))
    latest = read_from_positions(recs, commits, "g", "latest").collect()
    assert {r.partition for r in latest} == {0}
    import pytest

    with pytest.raises(RuntimeError, match="t-1"):
        read_from_positions(recs, commits, "g", "none")
