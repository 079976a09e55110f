import os

from pyspark.sql import functions as F
from recordweave.streaming import consumers as sc
from recordweave.streaming.runner import run_available

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def _records(spark, start, n, topic="t"):
    rows = [(topic, i % 2, start + i, None, bytearray(b"k%d" % (i % 3)), bytearray(b"v")) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_min_batch_publishes_at_threshold_and_keeps_tail_pending(spark, scratch):
    handler = sc.min_batch_handler(scratch, _records(spark, 0, 1).select("topic", "partition", "offset").schema, 20)
    polls = [7, 8, 9, 25, 0, 19, 1, 3]
    start = 0
    for batch_id, n in enumerate(polls):
        handler(_records(spark, start, n), batch_id)
        if batch_id == 3:
            handler(_records(spark, start, n), batch_id)  # a replayed batch rewrites the same output
        start += n
    sizes = sorted(r.rows_in_batch for r in sc.published(spark, scratch).select("batch_id", "rows_in_batch").distinct().collect())
    assert sizes == [20, 24, 25]
    pending = spark.read.parquet(f"{scratch}/pending/batch_id={len(polls) - 1}")
    assert pending.count() == 3
    assert sc.published(spark, scratch).count() == 69


def test_file_sink_consumer_resumes_without_loss_or_doubles(spark, scratch):
    src, sink, group = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/group"
    first, second = _records(spark, 0, 50), _records(spark, 50, 30)
    first.union(first.limit(5)).repartition(3).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        run_available(stream, group, sink_format="parquet", sink_path=sink)

    run()
    second.repartition(2).write.mode("append").parquet(src)
    run()
    run()
    expected = first.union(first.limit(5)).union(second)
    got = spark.read.parquet(sink)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_partition_counts_state_survives_restart(spark, scratch):
    src = f"{scratch}/src"
    _records(spark, 0, 10).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(SCHEMA).parquet(src)
        run_available(sc.partition_counts(stream), f"{scratch}/group", sc.snapshot_handler(f"{scratch}/out"), output_mode="complete")

    run()
    _records(spark, 10, 6).write.mode("append").parquet(src)
    run()
    got = {r.partition: (r.records, r.value_bytes, r.max_offset) for r in sc.latest_snapshot(spark, f"{scratch}/out").collect()}
    assert got == {0: (8, 8, 14), 1: (8, 8, 15)}


def test_keyless_rate_stream_spreads_round_robin(spark, scratch):
    stream = sc.keyless_rate_stream(spark, "beats", 3, rows_per_second=50)
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
        "checkpointLocation", f"{scratch}/ck"
    ).trigger(processingTime="1 second").start()
    try:
        query.awaitTermination(4)
    finally:
        query.stop()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.where(F.col("key").isNotNull()).count() == 0
    assert {r.partition for r in got.select("partition").distinct().collect()} <= {0, 1, 2}
    assert os.path.isdir(f"{scratch}/ck")


def test_ledger_ingest_processes_each_file_once(spark, scratch):
    from recordweave.streaming import jobs

    root = f"{scratch}/landing-root/landing/ledger"
    # Made-up ledger lines: good ones, a short line, a bad id, CRLF and a missing final newline.
    files = {
        "dt=2026-09-01/a.txt": "1\x01Ann\x0112.5\x01TRUE\x012026-09-01\n2\x01Bo\x01n/a\x01t\x01\\N\nshort\x01x\n",
        "dt=2026-09-02/b.txt": "3\x01数据\x01-1\x01false\x01\r\nx9\x01Bad\x011\x01true\x01d",
    }

    def land(name):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(files[name])

    def run():
        stream = jobs.ledger_file_stream(spark, f"{scratch}/landing-root/landing/ledger/*/*")
        return jobs.ingest_ledger(stream, f"{scratch}/group", f"{scratch}/out")

    land("dt=2026-09-01/a.txt")
    run()
    land("dt=2026-09-02/b.txt")
    got = run()
    rows = sorted((r.id, r.name, r.amount, r.active, r.dt) for r in got.collect())
    assert rows == [(1, "Ann", 12.5, True, "2026-09-01"), (2, "Bo", None, None, None), (3, "数据", -1.0, False, "")]
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_two_groups_consume_independently(spark, scratch):
    from recordweave.streaming import jobs

    src = f"{scratch}/src"
    _records(spark, 0, 40).repartition(4).write.parquet(src)
    first = jobs.sink_records(jobs.record_stream(spark, src, SCHEMA), f"{scratch}/g1", f"{scratch}/s1")
    second = jobs.sink_records(jobs.record_stream(spark, src, SCHEMA, files_per_batch=2), f"{scratch}/g2", f"{scratch}/s2")
    assert first.count() == 40 and first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_replayed_batch_rewrites_the_same_lines(spark, scratch):
    # A batch replayed after a failure between its write and its commit.
    handler = sc.print_lines_handler(scratch)
    batch = _records(spark, 0, 12)
    handler(batch, 0)
    handler(batch, 0)
    handler(_records(spark, 12, 5), 1)
    rows = spark.read.parquet(f"{scratch}/rows")
    assert rows.count() == 17 and rows.select("offset").distinct().count() == 17
    assert spark.read.text(f"{scratch}/text").count() == 17


def test_assigned_partitions_resume_at_recorded_positions(spark, scratch):
    from recordweave.streaming import jobs, positions

    src, group = f"{scratch}/src", f"{scratch}/g"
    first = _records(spark, 0, 30)
    first.union(first.limit(4)).repartition(3).write.parquet(src)
    positions.hand_over(spark.createDataFrame([("t", 1, 5)], "topic string, partition int, position long"), group)
    lines = jobs.consume_assigned(jobs.record_stream(spark, src, SCHEMA), [0, 1], group)
    # Partition 1 starts at 5; copies of records 0 and 2 are kept.
    assert sorted(r.offset for r in lines.collect()) == sorted([*range(0, 30, 2), *range(5, 30, 2), 0, 2])
    _records(spark, 30, 6).write.mode("append").parquet(src)
    # The next consumer knows only the positions: its stream reads the folder from the beginning.
    lines = jobs.consume_assigned(jobs.record_stream(spark, src, SCHEMA), [0, 1], group)
    assert lines.count() == 30 + 6 - 2 + 2 and lines.where("offset >= 30").count() == 6
    got = {r.partition: (r.start_position, r.delivered, r.position) for r in positions.recorded_positions(spark, group).collect()}
    assert got == {0: (None, 20, 35), 1: (5, 16, 36)}


def test_a_batch_without_recorded_positions_is_delivered_again(spark, scratch):
    import shutil

    from recordweave.streaming import jobs, positions

    src, group = f"{scratch}/src", f"{scratch}/g"
    _records(spark, 0, 20).write.parquet(src)
    positions.hand_over(spark.createDataFrame([], "topic string, partition int, position long"), group)
    handler = positions._deliver_handler(group, "lost", lambda rows: rows)
    for _ in range(2):  # a replayed batch rewrites the same output
        handler(_records(spark, 0, 20), 0)
    assert positions.delivered_rows(spark, group).count() == 20
    # The run stops after delivery and before its positions are recorded.
    shutil.rmtree(f"{group}/positions/run=lost")
    report = jobs.take_over_group(jobs.record_stream(spark, src, SCHEMA), group).collect()
    assert sorted((r.partition, r.start_position, r.delivered, r.position) for r in report) == [(0, None, 10, 19), (1, None, 10, 20)]
    assert positions.delivered_rows(spark, group).count() == 20
    assert sum(r.delivered for r in jobs.take_over_group(jobs.record_stream(spark, src, SCHEMA), group).collect()) == 20


def test_continuous_consumer_commits_while_running(spark, scratch):
    import time

    from recordweave.streaming.runner import run_every

    src = f"{scratch}/src"
    _records(spark, 0, 10).write.parquet(src)
    query = run_every(spark.readStream.schema(SCHEMA).parquet(src), f"{scratch}/g", sc.print_lines_handler(f"{scratch}/out"), "1 second")
    try:
        query.processAllAvailable()
        _records(spark, 10, 5).write.mode("append").parquet(src)
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{scratch}/out/rows").count() == 15
    assert os.path.isdir(f"{scratch}/g/commits")
