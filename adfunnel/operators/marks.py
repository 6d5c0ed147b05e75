"""Load marks: the newest event time in the raw table and the newest load mark in the fact table.

Marks are whole seconds and are fetched as text computed in the session zone
(UTC), so only one short value ever reaches the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.times import format_time, from_text, parse_event_time, text_after, ts_lit
from adfunnel.schemas import EMPTY_SINK_MARK


def source_high_mark(tracking: DataFrame) -> DataFrame:
    """One row: ``source_mark``, the latest event time over all raw rows, before any filter.

    Junk text never wins, since only parsed times compete; null when no row has a time.
    """
    return tracking.agg(F.max(parse_event_time("ts")).alias("source_mark"))


def sink_high_mark(facts: DataFrame) -> DataFrame:
    """One row: ``sink_mark``, the greatest ``updated_at``, or 1970-01-01 23:59:59 for an empty table."""
    return facts.agg(F.coalesce(F.max("updated_at"), ts_lit(EMPTY_SINK_MARK)).alias("sink_mark"))


def detect_new_data(tracking: DataFrame, facts: DataFrame) -> DataFrame:
    """One row: both marks and ``due``, true when the source is ahead in whole seconds.

    The two one-row aggregates are stacked and folded into one row, which
    avoids a cross join.
    """
    src = tracking.select(parse_event_time("ts").alias("s"), F.lit(None).cast("timestamp").alias("k"))
    snk = facts.select(F.lit(None).cast("timestamp").alias("s"), F.col("updated_at").alias("k"))
    both = src.unionByName(snk).agg(
        F.max("s").alias("source_mark"), F.coalesce(F.max("k"), ts_lit(EMPTY_SINK_MARK)).alias("sink_mark")
    )
    return both.withColumn(
        "due", F.coalesce(F.col("source_mark") > F.col("sink_mark"), F.lit(False))
    )


def fetch_source_mark(tracking: DataFrame, after: _dt.datetime | None = None) -> _dt.datetime | None:
    """The source mark as a naive UTC datetime.

    With ``after``, only rows whose raw text sorts after that mark are read
    (a filter pushed to the scan, and a folder filter when the table is
    stored by event date): if any event is newer than ``after`` the result
    equals the full maximum, and None then means no event is newer.
    """
    rows = tracking
    if after is not None:
        rows = rows.where(text_after("ts", after))
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date") >= F.lit(after.date()))
    text = rows.agg(format_time(F.max(parse_event_time("ts")))).first()[0]
    return from_text(text)


def fetch_sink_mark(facts: DataFrame) -> _dt.datetime:
    """The sink mark as a naive UTC datetime, whole seconds."""
    return from_text(facts.agg(format_time(F.coalesce(F.max("updated_at"), ts_lit(EMPTY_SINK_MARK)))).first()[0])
