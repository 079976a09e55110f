"""Alerts on sends without a timely acknowledgement, on rows made up for the tests."""

from datetime import datetime, timedelta

from recordweave.streaming.alerts import raise_overdue
from recordweave.streaming.jobs import record_stream

NOON = datetime(2026, 9, 1, 12)
SENDS = "record_id long, topic string, created_at timestamp"
RECEIPTS = "record_id long, attempt int, error string, acked_at timestamp"


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def test_each_overdue_send_gives_one_alert_across_restarts(spark, scratch):
    waves = [
        (
            [(1, "a", at(0)), (2, "a", at(0)), (3, "b", at(1)), (4, "b", at(2)), (5, "b", at(3))],
            # 1 answers exactly at the limit, 2 just after it; 3 fails twice, one attempt copied.
            [(1, 1, None, at(30)), (2, 1, None, at(30.001)), (3, 1, "timeout", at(2)), (3, 1, "timeout", at(2)), (3, 2, "timeout", at(9)), (99, 1, None, at(5))],
        ),
        # The receipts of 4 come late and out of order; 5 never has one, 6 fails too late to count.
        ([(6, "c", at(60))], [(3, 3, None, at(50)), (4, 2, None, at(20)), (4, 1, "full", at(4)), (6, 1, "full", at(95))]),
        ([(7, "c", at(9000))], [(98, 1, None, at(9000))]),
        ([(8, "c", at(9001))], [(97, 1, None, at(9001))]),
    ]
    found = []
    for sends, receipts in waves:
        spark.createDataFrame(sends, SENDS).coalesce(1).write.mode("append").parquet(f"{scratch}/sends")
        spark.createDataFrame(receipts, RECEIPTS).coalesce(1).write.mode("append").parquet(f"{scratch}/receipts")
        alerts = raise_overdue(
            record_stream(spark, f"{scratch}/sends", SENDS), record_stream(spark, f"{scratch}/receipts", RECEIPTS), f"{scratch}/group", f"{scratch}/alerts"
        )
        found.append(sorted(tuple(row) for row in alerts.collect()))
    due = [(2, "a", at(0), 0), (3, "b", at(1), 2), (5, "b", at(3), 0), (6, "c", at(60), 0)]
    assert found == [[], [], due, due]
