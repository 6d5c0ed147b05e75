"""Cleaning raw events: projection, null drops, time parsing, bid cast and the mark window.

All steps are narrow transforms (no shuffle). Filters on the raw ``ts``
text are added alongside the exact tests so that Parquet can skip row groups.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.numbers import to_double
from adfunnel.functions.times import parse_event_time, strip_fraction, text_after, text_not_after, to_text, ts_lit
from adfunnel.schemas import ANALYTICS_COLUMNS, EVENT_TYPES


def project_tracking(tracking: DataFrame) -> DataFrame:
    """Keep the seven columns the analytics read, with stored values and types."""
    return tracking.select(*ANALYTICS_COLUMNS)


def drop_null_job(df: DataFrame) -> DataFrame:
    """Drop events that name no job."""
    return df.where(F.col("job_id").isNotNull())


def with_event_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Replace the raw time text by the parsed event time (null for junk)."""
    return df.withColumn(column, parse_event_time(column))


def drop_null_ts(df: DataFrame) -> DataFrame:
    """Drop events without a usable event time, after parsing; ``ts`` becomes that time."""
    return with_event_time(df.where(F.col("ts").isNotNull())).where(F.col("ts").isNotNull())


def cast_bid(df: DataFrame) -> DataFrame:
    """Bid as a double; null stays null."""
    return df.withColumn("bid", to_double("bid"))


def is_event_type(types: Sequence[str], column: str = "custom_track") -> Column:
    """Exact match: case, blanks and look-alike letters count, null never matches."""
    return F.coalesce(F.col(column).isin(list(types)), F.lit(False))


def filter_event_type(df: DataFrame, types: Sequence[str] = ("click",)) -> DataFrame:
    """Events of the given types, by exact match (a filter the scan can use)."""
    return df.where(F.col("custom_track").isin(list(types)))


def time_window(
    lo: _dt.datetime | None, hi: _dt.datetime | None, time_col: str = "ts", raw_col: str | None = None
) -> Column:
    """``lo < time <= hi`` in whole seconds; a bound of None is open.

    When ``raw_col`` names the raw text column, the matching text bounds are
    added so the scan can use them.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(time_col) > ts_lit(lo))
    if hi is not None:
        cond = cond & (F.col(time_col) <= ts_lit(hi))
    if raw_col is not None:
        cond = cond & text_after(raw_col, lo) & text_not_after(raw_col, hi)
    return cond


def filter_after_mark(df: DataFrame, lo: _dt.datetime | None, hi: _dt.datetime | None = None) -> DataFrame:
    """Events with ``lo < ts <= hi`` on an already parsed ``ts``."""
    return df.where(time_window(lo, hi))


def clean_tracking(
    tracking: DataFrame,
    lo: _dt.datetime | None,
    hi: _dt.datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The cleaning step of a load: project, drop rows without job or time,
    parse time, cast bid, keep events in ``(lo, hi]``.

    ``custom_track`` is not filtered here. The text bounds on the raw ``ts``
    are applied before parsing, so they are pushed to the scan. ``keep``
    names further raw columns to carry along.
    """
    if "event_date" in tracking.columns:
        # A raw table stored by event date: prune the date folders outside the window.
        if lo is not None:
            tracking = tracking.where(F.col("event_date") >= F.lit(lo.date()))
        if hi is not None:
            tracking = tracking.where(F.col("event_date") <= F.lit(hi.date()))
    raw = tracking.select(*ANALYTICS_COLUMNS, *keep).where(
        F.col("job_id").isNotNull() & F.col("ts").isNotNull() & text_after("ts", lo) & text_not_after("ts", hi)
    )
    # Once the time parses, its cut text is fixed-width and sorts in time
    # order, so the exact window test can run on the text and the parse runs once.
    cut = strip_fraction("ts")
    if lo is not None:
        raw = raw.where(cut > F.lit(to_text(lo)))
    if hi is not None:
        raw = raw.where(cut <= F.lit(to_text(hi)))
    parsed = cast_bid(with_event_time(raw))
    return parsed.where(F.col("ts").isNotNull())


def valid_events(
    tracking: DataFrame,
    lo: _dt.datetime | None = None,
    hi: _dt.datetime | None = None,
    types: Sequence[str] = EVENT_TYPES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cleaned events of the known types in ``(lo, hi]``: the input of every hourly metric."""
    return filter_event_type(clean_tracking(tracking, lo, hi, keep), types)
