import json

import pytest

from recordweave.sources import kafka


def test_source_options():
    opts = kafka.kafka_options("b1:9092,b2:9092", assign={"t": [2, 0]}, starting_offsets="earliest", compression="gzip")
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "assign": json.dumps({"t": [0, 2]}),
        "startingOffsets": "earliest",
        "kafka.compression.type": "gzip",
    }
    assert kafka.kafka_options("b:1", pattern="test.*")["subscribePattern"] == "test.*"
    with pytest.raises(ValueError):
        kafka.kafka_options("b:1", subscribe=["a"], pattern="b")


def test_starting_offsets_from_positions():
    rows = [("t", 0, 4), ("t", 1, None), ("u", 0, 7)]
    assert json.loads(kafka.starting_offsets(rows, "earliest")) == {"t": {"0": 4, "1": -2}, "u": {"0": 7}}
    assert json.loads(kafka.starting_offsets(rows, "latest"))["t"]["1"] == -1
    with pytest.raises(RuntimeError, match="t-1"):
        kafka.starting_offsets(rows, "none")


def test_missing_connector_is_a_clear_error(spark):
    with pytest.raises(RuntimeError, match="Kafka connector"):
        kafka.read_kafka(spark, kafka.kafka_options("localhost:1", subscribe=["t"]), streaming=False)
