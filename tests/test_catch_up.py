"""Ingest after an outage: saved positions, events sent again, and stops midway."""

import json

import pytest
from adfunnel.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA
from adfunnel.sources.tables import read_table
from adfunnel.streaming import catch_up

COLUMNS = [*MESSAGE_FIELDS, "partition", "offset"]


def _rows(df):
    return sorted(map(tuple, df.select(COLUMNS).collect()), key=repr)


@pytest.fixture
def split_topic(spark, data_root, tmp_path):
    """The topic in seven files of mixed partitions, each of which becomes a batch."""
    topic = read_table(spark, f"{data_root}/sf0.001", "tracking_topic")
    topic.repartition(7).write.parquet(f"{tmp_path}/topic")
    return topic, read_table(spark, f"{data_root}/sf0.001", "topic_commits")


def _start(spark, commits, path):
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{path}/topic")
    catch_up.start_catch_up(stream, commits, *(f"{path}/{n}" for n in ("events", "rejects", "positions", "checkpoint")))


def test_positions_for_a_broker():
    found = json.loads(catch_up.kafka_starting_offsets("events", [0, 1, 2], {1: 40}))
    assert found == {"events": {"0": -2, "1": 40, "2": -2}}
