"""Catching up with the topic after an outage, into a table with one row per event.

Each partition of the topic goes on from its last saved position. An event that was
sent again replaces its earlier version whole, and the version with the latest
broker timestamp wins in whatever order they are read.

The table is kept by the day in its ids, so a batch rewrites only the days that its
events belong to. The new days are first written aside and complete. If the stream
stops while they replace the old ones, the repeated batch takes them from there.
Only then are the new positions saved.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.ids import uuid_time
from adfunnel.operators import messages
from adfunnel.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA, TRACKING_SCHEMA
from adfunnel.sources.files import exists, remove
from adfunnel.streaming.common import ONCE, finish, with_trigger

POSITIONS = "partition int, next_offset long, committed_at timestamp"
PLACED = T.StructType([*(f for f in MESSAGE_SCHEMA if f.name in ("partition", "offset", "timestamp")), *(TRACKING_SCHEMA[c] for c in MESSAGE_FIELDS)])
VERSION = ["timestamp", "partition", "offset"]  # the greatest is the latest
OTHER_DAY = "other"


def last_positions(commits: DataFrame) -> dict[int, int]:
    """The first unread offset of each partition: that of its latest commit, the smallest if several share its time."""
    order = F.struct(F.col("committed_at"), -F.col("next_offset"))
    return {r["partition"]: r.next_offset for r in commits.groupBy("partition").agg(F.max_by("next_offset", order).alias("next_offset")).collect()}


def first_start(spark: SparkSession, commits: DataFrame, path: str) -> dict[int, int]:
    """The positions at which the stream first started, which ``path`` remembers for later starts."""
    if not exists(spark, f"{path}/_SUCCESS"):
        rows = spark.createDataFrame(list(last_positions(commits).items()), "partition int, next_offset long")
        rows.coalesce(1).write.mode("overwrite").parquet(path)
    return {r["partition"]: r.next_offset for r in spark.read.schema(POSITIONS).parquet(path).collect()}


def unread(positions: dict[int, int]) -> Column:
    """True for messages at or after their partition's position; all count in a partition without one."""
    read = [(F.col("partition") == p) & (F.col("offset") < n) for p, n in sorted(positions.items())]
    return ~F.greatest(*read, F.lit(False), F.lit(False))


def kafka_starting_offsets(topic: str, partitions: list[int], positions: dict[int, int]) -> str:
    """The option ``startingOffsets`` for a broker, which must name every partition; -2 is the earliest message."""
    return json.dumps({topic: {str(p): positions.get(p, -2) for p in partitions}})


def latest_versions(events: DataFrame) -> DataFrame:
    """One row for each ``create_time``: its latest version."""
    rest = [c for c in events.columns if c not in (*VERSION, "create_time")]
    latest = events.groupBy("create_time").agg(F.max(F.struct(*VERSION, *rest)).alias("latest"))
    return latest.select(*[F.col("create_time") if c == "create_time" else F.col(f"latest.{c}").alias(c) for c in events.columns])


def with_day(events: DataFrame) -> DataFrame:
    """Add ``day``, the date in a version-1 id. Other ids share one value."""
    day = F.date_format(uuid_time("create_time"), "yyyy-MM-dd")
    return events.withColumn("day", F.when(F.substring("create_time", 15, 1) == "1", day).otherwise(OTHER_DAY))


def merge_events(events: DataFrame, table: str, aside: str) -> None:
    """Put the latest versions of ``events`` into the table, by way of the folder ``aside``."""
    spark = events.sparkSession
    schema = with_day(events).schema
    begun = exists(spark, f"{aside}/_SUCCESS")  # by an earlier attempt
    if not begun:
        fresh = with_day(latest_versions(events)).persist()
        days = [r.day for r in fresh.select("day").distinct().collect()]
        if exists(spark, table):
            fresh_and_old = fresh.unionByName(spark.read.schema(schema).parquet(table).where(F.col("day").isin(days)))
        else:
            fresh_and_old = fresh
        latest_versions(fresh_and_old).write.mode("overwrite").partitionBy("day").parquet(aside)
        fresh.unpersist()
    merged = spark.read.schema(schema).parquet(aside)
    merged.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
    if not begun:
        remove(spark, aside)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The table: the latest version of every event, with its place in the topic."""
    rows = spark.read.schema(PLACED).parquet(table)
    return rows.select(*MESSAGE_FIELDS, "partition", "offset")


def start_catch_up(
    stream: DataFrame, commits: DataFrame, table: str, rejects: str, positions: str, checkpoint: str, trigger: dict = ONCE
) -> StreamingQuery:
    """Start (or resume) the ingest of ``stream`` from the positions in ``commits``.

    Events go to ``table``, refused messages with a reason to ``rejects``, and after
    each batch the new positions, in the columns of ``commits``, to ``positions``.
    """
    begin = unread(first_start(stream.sparkSession, commits, f"{checkpoint}/first-start"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        place = f"batch={batch_id:012d}"
        messages.message_rejects(batch).write.mode("overwrite").parquet(f"{rejects}/{place}")
        merge_events(messages.decode_events(batch, keep=("timestamp",)), table, f"{checkpoint}/merged/{place}")
        reached = batch.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"), F.current_timestamp().alias("committed_at"))
        reached.coalesce(1).write.mode("overwrite").parquet(f"{positions}/{place}")
        batch.unpersist()

    writer = stream.where(begin).writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint}/stream")
    return finish(with_trigger(writer, trigger).start(), trigger)
