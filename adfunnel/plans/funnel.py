"""The incremental hourly load and the steps it is made of.

A load covers events with ``lo < event time <= hi``: ``lo`` is the fact
table's newest mark and ``hi`` the raw table's newest event time. Both are
read first, as two small aggregates; they then enter the plan as literals,
so the raw-text bounds reach the Parquet scan and skip old row groups.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions import times as tf
from adfunnel.functions.ids import uuid_v1
from adfunnel.functions.numbers import to_double
from adfunnel.operators import clean, facts, marks, metrics
from adfunnel.schemas import DEFAULT_SOURCE_LABEL, FACT_SCHEMA, TRACKING_COLUMNS
from adfunnel.sources.tables import read_facts, read_job, read_tracking, scan_tracking, table_path


def load_window(
    tracking: DataFrame, fact_table: DataFrame, hi: _dt.datetime | None = None
) -> tuple[_dt.datetime, _dt.datetime | None]:
    """``(lo, hi)`` of the next load.

    ``lo`` is the sink mark. ``hi`` is the source mark, lowered to the
    caller's ``hi`` if given; it is None when no event is newer than ``lo``,
    and then the load has no rows. Only rows whose raw text sorts after
    ``lo`` are scanned for the source mark.
    """
    lo = marks.fetch_sink_mark(fact_table)
    src = marks.fetch_source_mark(tracking, after=lo)
    if src is not None and hi is not None:
        src = min(src, hi)
    return lo, src


def load_facts(
    tracking: DataFrame,
    job: DataFrame,
    lo: _dt.datetime | None,
    hi: _dt.datetime,
    merge_null_keys: bool = False,
    label: str = DEFAULT_SOURCE_LABEL,
) -> DataFrame:
    """Fact rows of one load over ``(lo, hi]``, stamped ``updated_at = hi``.

    Plan: pushed scan, narrow cleaning, one partial and final aggregate, a
    join to the job dimension, and the
    projection. Every job row with a matching id gives its own row.
    """
    events = clean.valid_events(tracking, lo, hi)
    m = metrics.funnel_metrics(events, merge_null_keys=merge_null_keys, absent_as_null=False)
    enriched = facts.enrich_company(m, facts.load_job_dimension(job))
    return facts.finalize_facts(enriched, hi, label)


def _empty_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)


def _window_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    tracking = read_tracking(spark, tables_dir)
    lo, hi = load_window(tracking, read_facts(spark, tables_dir))
    # With no newer event the window (lo, lo] is empty.
    return clean.valid_events(tracking, lo, hi if hi is not None else lo)


def hourly_job_facts(
    spark: SparkSession,
    tables_dir: str,
    hi: _dt.datetime | None = None,
    merge_null_keys: bool = False,
    label: str = DEFAULT_SOURCE_LABEL,
) -> DataFrame:
    """One incremental load's fact rows: events after the fact table's mark,
    up to the raw table's newest event time (or the caller's lower ``hi``)."""
    tracking = read_tracking(spark, tables_dir)
    lo, top = load_window(tracking, read_facts(spark, tables_dir), hi)
    if top is None:
        return _empty_facts(spark)
    return load_facts(tracking, read_job(spark, tables_dir), lo, top, merge_null_keys, label)


def hourly_job_facts_merged_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load with null grain keys merged: one row per grain and job row."""
    return hourly_job_facts(spark, tables_dir, merge_null_keys=True)


def hourly_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_clicks(_window_events(spark, tables_dir))


def hourly_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_conversions(_window_events(spark, tables_dir))


def hourly_qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_qualified(_window_events(spark, tables_dir))


def hourly_unqualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_unqualified(_window_events(spark, tables_dir))


def merge_funnel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.merge_funnel_metrics(_window_events(spark, tables_dir))


def enrich_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = merge_funnel_metrics(spark, tables_dir)
    return facts.enrich_company(m, facts.load_job_dimension(read_job(spark, tables_dir)))


def _metrics_and_mark(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, _dt.datetime | None]:
    """The window's merged metrics and the source mark, for which old events are read only if there are no new ones."""
    tracking = read_tracking(spark, tables_dir)
    lo, hi = load_window(tracking, read_facts(spark, tables_dir))
    merged = metrics.merge_funnel_metrics(clean.valid_events(tracking, lo, hi or lo))
    return merged, hi or marks.fetch_source_mark(tracking)


def stamp_lineage(spark: SparkSession, tables_dir: str, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    m, mark = _metrics_and_mark(spark, tables_dir)
    if mark is None:
        return m.withColumns({"updated_at": F.lit(None).cast("timestamp"), "sources": F.lit(label)})
    return facts.stamp_lineage(m, mark, label)


def rename_fact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.rename_fact_columns(merge_funnel_metrics(spark, tables_dir))


def fill_zero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fill_zero_counts(rename_fact_columns(spark, tables_dir))


def finalize_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The step-by-step form of the load: merged metrics, company, lineage, names, zeros, order."""
    m, mark = _metrics_and_mark(spark, tables_dir)
    if mark is None:
        return _empty_facts(spark)
    return facts.finalize_facts(facts.enrich_company(m, facts.load_job_dimension(read_job(spark, tables_dir))), mark)


def preview_facts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return facts.preview_facts(hourly_job_facts(spark, tables_dir), n)


def round_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean click bid per job and its stored two-place form, over all valid events."""
    events = clean.valid_events(read_tracking(spark, tables_dir))
    return metrics.per_job_mean_bid(events)


def clean_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    lo = marks.fetch_sink_mark(read_facts(spark, tables_dir))
    return clean.clean_tracking(read_tracking(spark, tables_dir), lo)


def filter_after_mark(
    spark: SparkSession, tables_dir: str, lo: _dt.datetime | None = None, hi: _dt.datetime | None = None
) -> DataFrame:
    if lo is None:
        lo = marks.fetch_sink_mark(read_facts(spark, tables_dir))
    return clean.clean_tracking(read_tracking(spark, tables_dir), lo, hi)


def filter_event_type(spark: SparkSession, tables_dir: str, types: Sequence[str] = ("click",)) -> DataFrame:
    return clean.filter_event_type(clean.project_tracking(read_tracking(spark, tables_dir)), types)


def project_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.project_tracking(read_tracking(spark, tables_dir))


def drop_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_null_job(read_tracking(spark, tables_dir))


def drop_null_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_null_ts(clean.project_tracking(read_tracking(spark, tables_dir)))


def strip_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tracking(spark, tables_dir)
    return t.select("create_time", "ts", tf.strip_fraction("ts").alias("ts_cut"))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tracking(spark, tables_dir)
    return t.select("create_time", "ts", tf.parse_event_time("ts").alias("event_time"))


def cast_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tracking(spark, tables_dir)
    return t.select("create_time", to_double("bid").alias("bid"))


def date_hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tracking(spark, tables_dir).select("create_time", tf.parse_event_time("ts").alias("event_time"))
    return t.where(F.col("event_time").isNotNull()).select(
        "create_time", "event_time", tf.event_date("event_time").alias("event_date"), tf.event_hour("event_time").alias("event_hour")
    )


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = read_facts(spark, tables_dir)
    return f.select(
        "job_id",
        "dates",
        "hours",
        "updated_at",
        tf.format_time("updated_at").alias("updated_at_text"),
        tf.hour_start_text("dates", "hours").alias("hour_start_text"),
    )


def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version-1 UUID per timed raw event, carrying its event time, stable per ``create_time``."""
    t = read_tracking(spark, tables_dir).select("create_time", tf.parse_event_time("ts").alias("event_time"))
    t = t.where(F.col("event_time").isNotNull())
    return t.withColumn("event_id", uuid_v1("event_time", "create_time"))


def scan_tracking_files(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The whole raw table with its declared schema; format and options are configurable."""
    return scan_tracking(spark, table_path(tables_dir, "tracking"), fmt, options).select(*TRACKING_COLUMNS)


def load_job_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.load_job_dimension(read_job(spark, tables_dir))


def source_high_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks.source_high_mark(read_tracking(spark, tables_dir))


def sink_high_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks.sink_high_mark(read_facts(spark, tables_dir))


def detect_new_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks.detect_new_data(read_tracking(spark, tables_dir), read_facts(spark, tables_dir))
