"""Checks on the raw table and the job dimension, to watch ingest quality."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions import evaluate_once
from adfunnel.functions.ids import canonical_uuid, landed_after_hex, uuid_time, uuid_time_hex
from adfunnel.functions.times import event_date, parse_event_time, ts_lit
from adfunnel.operators.clean import valid_events
from adfunnel.schemas import EVENT_TYPES


def dedupe_tracking(tracking: DataFrame) -> DataFrame:
    """One row per ``create_time``: replayed landings are exact copies, so any copy will do.

    Shuffles on ``create_time`` only, whose copies are few, so no task gets a hot key.
    """
    return tracking.dropDuplicates(["create_time"])


def rejection_reason() -> Column:
    """Why a raw row is not a valid event, the first that applies; null for a valid event."""
    t = parse_event_time("ts")
    return (
        F.when(F.col("job_id").isNull(), F.lit("no_job"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
        .when(t.isNull(), F.lit("bad_time"))
        .when(~F.coalesce(F.col("custom_track").isin(EVENT_TYPES), F.lit(False)), F.lit("unknown_type"))
    )


def quarantine_bad_tracking(tracking: DataFrame) -> DataFrame:
    """Raw rows the cleaning drops (marks ignored), with the first reason each fails."""
    out = tracking.select("create_time", "ts", "job_id", "custom_track", rejection_reason().alias("reason"))
    return out.where(F.col("reason").isNotNull())


def tracking_column_profile(tracking: DataFrame) -> DataFrame:
    """Per raw column: non-null and null row counts and the exact number of distinct values.

    Columns are stacked into (column, value) pairs and counted per pair with
    partial aggregation, so a value shared by most rows (such as null in the
    web columns) collapses inside each task before the shuffle.
    """
    names = tracking.columns
    stacked = tracking.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in names])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    # Start from the names, so that an empty table has its columns too.
    every = tracking.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in names])).alias("column_name"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return every.join(prof, "column_name", "left").select("column_name", count("non_null"), count("nulls"), count("distinct_values"))


def duplicate_job_ids(job: DataFrame) -> DataFrame:
    """Job ids present in more than one dimension row, which multiply fact rows."""
    return (
        job.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("company_id").alias("companies"),
            F.max(F.col("company_id").isNull()).alias("has_null_company"),
        )
        .where(F.col("rows") > 1)
        .select("id", "rows", F.col("companies").cast("bigint"), "has_null_company")
    )


def unknown_job_events(tracking: DataFrame, job: DataFrame) -> DataFrame:
    """Jobs with valid events but no dimension row: their facts carry no company.

    Events are aggregated per job first, so the anti join sees one row per job.
    """
    per_job = valid_events(tracking).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    known = job.select(F.col("id").alias("job_id")).where(F.col("job_id").isNotNull())
    return per_job.join(known, on="job_id", how="left_anti")


def late_event_audit(tracking: DataFrame, sink_mark: _dt.datetime) -> DataFrame:
    """Valid events that landed after the sink mark but carry an event time at or before it.

    A mark-based load never sees them. The landing time is the time field of
    the version-1 ``create_time``. The narrow filter runs before the dedupe,
    so only late rows are shuffled.
    """
    mark = ts_lit(sink_mark)
    event_time = parse_event_time("ts")
    # The landing test compares the id's time field as text, so the filter
    # stays in generated code; the numeric landing time is computed only for
    # the rows that pass.
    typed = tracking.where(F.col("job_id").isNotNull() & F.col("custom_track").isin(EVENT_TYPES))
    typed = evaluate_once(typed, canonical_uuid("create_time"), "_id")
    late = typed.where((uuid_time_hex("_id") > F.lit(landed_after_hex(sink_mark))) & (event_time <= mark))
    late = late.select(
        "create_time", "job_id", "custom_track", event_time.alias("event_time"), uuid_time("_id").alias("landed_at"),
    )
    lateness = F.floor((F.unix_micros("landed_at") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("bigint")
    return late.dropDuplicates(["create_time"]).withColumn("lateness_seconds", lateness)


def reconcile_facts_with_raw(tracking: DataFrame, facts: DataFrame) -> DataFrame:
    """Daily counts per event type: valid raw events (once per ``create_time``) against the fact table.

    Repeats are dropped once for all types, and both sides are reduced to one
    row per date before the full outer join.
    """
    ev = valid_events(tracking, keep=["create_time"]).select(event_date("ts").alias("dates"), "custom_track", "create_time").distinct()
    raw = ev.groupBy("dates").agg(
        *[F.count_if((F.col("custom_track") == t) & F.col("create_time").isNotNull()).alias(f"raw_{n}")
          for t, n in zip(EVENT_TYPES, ["clicks", "conversion", "qualified", "unqualified"])]
    )
    fact = facts.groupBy("dates").agg(
        F.sum("clicks").alias("fact_clicks"),
        F.sum("conversion").alias("fact_conversion"),
        F.sum("qualified_application").alias("fact_qualified"),
        F.sum("disqualified_application").alias("fact_unqualified"),
    )
    both = raw.join(fact, on="dates", how="full")
    cols = ["raw_clicks", "fact_clicks", "raw_conversion", "fact_conversion",
            "raw_qualified", "fact_qualified", "raw_unqualified", "fact_unqualified"]
    return both.select("dates", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def event_type_mix_daily(tracking: DataFrame) -> DataFrame:
    """Per event date, each stored ``custom_track`` value (misspelt and null too) with its row count and share."""
    t = tracking.select(parse_event_time("ts").alias("event_time"), "custom_track").where(F.col("event_time").isNotNull())
    counts = t.groupBy(event_date("event_time").alias("event_date"), "custom_track").agg(F.count(F.lit(1)).alias("rows"))
    day = Window.partitionBy("event_date")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(day))


def with_event_partition(tracking: DataFrame) -> DataFrame:
    """All raw columns plus ``event_time`` and ``event_date``; rows without a time keep nulls."""
    t = parse_event_time("ts")
    return tracking.withColumns({"event_time": t, "event_date": event_date(t)})
