"""Fact rows for events that landed too late for the load that covers their time.

A mark-based load covers the events up to its mark. An event that lands after
the load ran, but carries an earlier time, is in no load. It belongs to the
load with the smallest mark at or after its event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions import evaluate_once
from adfunnel.functions.ids import canonical_uuid, uuid_time
from adfunnel.operators import clean, facts, metrics
from adfunnel.schemas import DEFAULT_SOURCE_LABEL, FACT_COLUMNS


def with_load_mark(events: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``updated_at``, the smallest of ``marks`` at or after ``ts``; events after the newest mark go.

    Events meet only the marks of their own hour and the first one after it, so
    the join is on the hour. Just one row per hour is put in order.
    """
    hour = F.date_trunc("hour", "ts").alias("_hour")
    per_hour = marks.groupBy(F.date_trunc("hour", "updated_at").alias("_hour")).agg(F.array_sort(F.collect_set("updated_at")).alias("_marks"))
    later = Window.orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    hours = events.select(hour).distinct().join(per_hour, "_hour", "full")
    following = F.first(F.get("_marks", F.lit(0)), ignorenulls=True).over(later)
    hours = hours.select("_hour", F.concat(F.coalesce("_marks", F.array().cast("array<timestamp>")), F.array(following)).alias("_marks"))
    found = events.withColumn("_hour", F.date_trunc("hour", "ts")).join(hours, "_hour")
    mark = F.get(F.filter("_marks", lambda m: m >= F.col("ts")), F.lit(0))
    return found.withColumn("updated_at", mark).where("updated_at is not null").drop("_hour", "_marks")


def lost_events(tracking: DataFrame, loads: DataFrame, until: Column) -> DataFrame:
    """Valid events that landed after their load ran, each ``create_time`` once, with the load's ``updated_at``.

    ``loads`` has ``updated_at`` and ``ran_at``. Events that landed after ``until`` are
    left for later. The landing time is that in the version-1 ``create_time``; rows
    with another id are left out.
    """
    events = evaluate_once(clean.valid_events(tracking, keep=["create_time"]), canonical_uuid("create_time"), "_id")
    events = events.where(F.substring("_id", 15, 1) == "1")
    events = events.withColumn("landed_at", uuid_time("_id")).drop("_id").where((F.col("landed_at") > F.col("ts")) & (F.col("landed_at") <= until))
    found = with_load_mark(events, loads.select("updated_at")).join(loads, "updated_at")
    return found.where("landed_at > ran_at").dropDuplicates(["create_time"])


def late_facts(lost: DataFrame, job: DataFrame, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Fact rows of the lost events alone, one set per load, stamped with the load's mark."""
    found = facts.enrich_company(metrics.funnel_metrics(lost, absent_as_null=False, also=["updated_at"]), facts.load_job_dimension(job))
    return facts.rename_fact_columns(found).withColumn("sources", F.lit(label)).select(*FACT_COLUMNS)
