"""Synthetic raw events of any size, for load tests and benchmarks.

Rows come from ``spark.range``; every field is an independent hash draw
from the row id and a seed, so a table of any size is generated in parallel
and the same seed always gives the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.ids import uuid_v1
from adfunnel.functions.times import format_time, to_text
from adfunnel.schemas import TRACKING_FIELDS

# Value domains of the tracker's event generator.
PUBLISHER_IDS = list(range(1, 39))
JOB_IDS = list(range(1, 241))
CAMPAIGN_IDS = [1, 4, 5, 7, 10, 11, 33, 48, 54, 90, 91, 92]
GROUP_IDS = [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 34]
BIDS = list(range(0, 8))
# Event types and their weights out of 100.
EVENT_TYPE_WEIGHTS = [("click", 70), ("conversion", 10), ("qualified", 10), ("unqualified", 10)]


def _draw(seed: int, field: str, k: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(k))


def _pick(values: list, seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values)) + 1).cast("int"))


def _event_type(seed: int) -> Column:
    d = _draw(seed, "custom_track", 100)
    out, bound = None, 0
    for name, weight in EVENT_TYPE_WEIGHTS:
        bound += weight
        out = F.when(d < bound, F.lit(name)) if out is None else out.when(d < bound, F.lit(name))
    return out


def generate_events(
    spark: SparkSession,
    rows: int,
    start: _dt.datetime = _dt.datetime(2024, 3, 1),
    seconds_per_event: float = 5.0,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` raw events, one every ``seconds_per_event`` from ``start``, in the raw table's 29 columns.

    Publisher, job, campaign, group and bid are uniform over the generator's
    domains; event types follow its 70/10/10/10 weights. ``create_time`` is a
    version-1 UUID of the landing time, which here equals the event time.
    """
    base = spark.range(0, rows, numPartitions=partitions)
    landed = F.timestamp_micros(
        F.unix_micros(F.lit(to_text(start)).cast("timestamp")) + (F.col("id") * F.lit(seconds_per_event * 1_000_000)).cast("bigint")
    )
    df = base.select(
        "id",
        landed.alias("_landed"),
        _pick(BIDS, seed, "bid").alias("bid"),
        _event_type(seed).alias("custom_track"),
        _pick(JOB_IDS, seed, "job_id").cast("bigint").alias("job_id"),
        _pick(PUBLISHER_IDS, seed, "publisher_id").alias("publisher_id"),
        _pick(GROUP_IDS, seed, "group_id").alias("group_id"),
        _pick(CAMPAIGN_IDS, seed, "campaign_id").alias("campaign_id"),
    )
    df = df.withColumns({"create_time": uuid_v1("_landed", "id"), "ts": format_time("_landed")})
    have = set(df.columns)
    return df.select(*[(F.col(n) if n in have else F.lit(None)).cast(t).alias(n) for n, t in TRACKING_FIELDS])
